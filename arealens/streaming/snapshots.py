"""Keep the clean area table, and the figures shown from it, current from the landed feed read as a stream.

The current row of an area-month is the delivery that wins among all that arrived, whatever their
order. Each micro-batch is therefore reduced to its own winners and merged into the table; an exact repeat or
an older delivery changes nothing however late it arrives. Refused rows go to a quarantine folder
per batch, which a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.segments import burden_shares
from ..plans.snapshots import clean_feed, latest_delivery, reject_feed
from ..schema import CLEAN_COLUMNS, GROUP
from .upserts import UpsertTable

DASHBOARD_MEANS = ["rent_to_income", "commute_min_proxy", "stops_per_km2", "zori"]


def _table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, lambda rows: latest_delivery(rows).select(*CLEAN_COLUMNS), ["metro_key"])


def _figures(spark: SparkSession, path: str) -> UpsertTable:
    def newest(rows: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in GROUP])  # the batch number leads
        return rows.groupBy(*GROUP).agg(F.max(values).alias("_new")).select(*GROUP, "_new.*")

    return UpsertTable(spark, path, newest)


def start_snapshot_stream(feed: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                          trigger: dict | None = None, figures_path: str | None = None) -> StreamingQuery:
    """Start the upsert stream over ``feed`` (a streaming DataFrame with the landed-feed columns).

    With ``figures_path``, the dashboard figures of every metro and month that a batch touches are
    computed anew from the table and replace the earlier ones.
    """
    def write_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        table = _table(spark, table_path)
        table.write(clean_feed(batch), number)
        reject_feed(batch).write.mode("overwrite").parquet(f"{rejects_path}/batch={number}")
        if figures_path:
            touched = clean_feed(batch).select(*GROUP).distinct()
            figures = dashboard_figures(table.read().join(touched, GROUP, "left_semi"))
            _figures(spark, figures_path).write(figures.select(*GROUP, F.lit(number).alias("_batch"), *figures.columns[2:]), number)

    stream = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table as of the last batch."""
    return _table(spark, table_path).read()


def quarantine(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Refused rows appended by the stream, once per distinct row."""
    return spark.read.parquet(rejects_path).drop("batch").dropDuplicates()


def dashboard_figures(clean: DataFrame) -> DataFrame:
    """Headline figures per metro and month: areas, means, shares of burdened areas, latest delivery."""
    return clean.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_areas"), *[F.avg(c).alias(f"mean_{c}") for c in DASHBOARD_MEANS],
        *burden_shares(), F.max("ingested_at").alias("last_ingested_at"))


def current_figures(spark: SparkSession, figures_path: str) -> DataFrame:
    """The dashboard figures as of the last batch."""
    return _figures(spark, figures_path).read().drop("_batch")
