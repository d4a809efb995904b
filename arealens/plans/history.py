"""Areas over time: the gap-free monthly panel, spells of pressure, and one history from all sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.segment import median_quadrants
from ..schema import GROUP, KEY_COLUMNS, NUMERIC_COLUMNS
from ..sources.publish import publish
from ..sources.tables import fresh_folder, read_table
from .archives import archive_ingest, metro_extract_load
from .snapshots import QUARTERS, load_clean

AREA = ["metro_key", "zcta"]
PANEL_MEASURES = ["rent_to_income", "commute_min_proxy", "stops_per_km2", "zori"]
HISTORY_COLUMNS = [*NUMERIC_COLUMNS, "median_income", "income_segment"]


def area_time_panel(spark: SparkSession, base: str) -> DataFrame:
    """One row per area and calendar month from its first to its last, with the changes over a year.

    Months without a delivery have ``observed`` false and no values. All steps work on an area's own
    rows, so the data is shuffled once.
    """
    values = F.struct("period", *PANEL_MEASURES)  # the latest period of a month counts
    clean = load_clean(spark, base).repartition(*AREA)
    months = clean.groupBy(*AREA, F.trunc("period", "month").alias("month")).agg(F.max(values).alias("_v"))
    area = Window.partitionBy(*AREA).orderBy("month")
    # Every month also stands for the gap that follows it.
    until = F.coalesce(F.add_months(F.lead("month").over(area), -1), F.col("month"))
    spread = months.withColumn("_until", until).select(
        *AREA, F.col("month").alias("_at"), "_v", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("month"))
    observed = F.col("month") == F.col("_at")
    panel = spread.select(*AREA, "month", observed.alias("observed"), *[F.when(observed, F.col("_v")[m]).alias(m) for m in PANEL_MEASURES])
    return panel.select("*", *[(F.col(m) - F.lag(m, 12).over(area)).alias(f"{m}_change") for m in PANEL_MEASURES])


def persistent_pressure_areas(spark: SparkSession, base: str) -> DataFrame:
    """Spells in which an area stays above its metro's medians of both rent burden and commute.

    Successive snapshots of the metro count, in the quarterly extracts; a snapshot without the area, or with another
    label, ends the spell.
    """
    labelled = median_quadrants(load_clean(spark, base, QUARTERS), "commute_min_proxy", "rent_to_income", GROUP)
    snapshots = labelled.select(*GROUP).distinct()
    number = F.row_number().over(Window.partitionBy("metro_key").orderBy("period"))
    snapshots = snapshots.select(*GROUP, number.alias("_no"), F.lead("period").over(Window.partitionBy("metro_key").orderBy("period")).isNull().alias("_last"))
    pressed = labelled.where(F.col("quadrant") == "high_pressure").join(snapshots, GROUP)
    # Within a spell, the snapshot's number and the row's place rise together.
    spell = F.col("_no") - F.row_number().over(Window.partitionBy(*AREA).orderBy("period"))
    return pressed.withColumn("_spell", spell).groupBy(*AREA, "_spell").agg(
        F.min("period").alias("start_period"), F.max("period").alias("end_period"), F.count(F.lit(1)).alias("n_snapshots"),
        F.max("_last").alias("ongoing"), *[F.avg(m).alias(f"mean_{m}") for m in PANEL_MEASURES[:3]],
    ).drop("_spell")


def area_history_build(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One current row per area and month from the feed, the quarterly extracts, the archives and the CSV files.

    The latest arrival wins as a whole; ties go to the source named first, then to the greater path and line.
    The history is published under ``root``, partitioned by metro, and returned as written.
    """
    def files(rows: DataFrame, listing: str) -> DataFrame:
        arrived = read_table(spark, base, listing).select("path", F.col("modificationTime").alias("arrived_at"))
        return rows.join(arrived, "path")

    sources = {
        "feed": load_clean(spark, base).withColumnRenamed("ingested_at", "arrived_at"),
        "quarterly": load_clean(spark, base, QUARTERS).withColumnRenamed("ingested_at", "arrived_at"),
        "archive": files(archive_ingest(spark, base), "source_archives"),
        "csv": files(metro_extract_load(spark, base), "metro_csv_files"),
    }
    candidates = []
    for place, (name, rows) in enumerate(sources.items()):
        path, line = (F.col(c) if c in rows.columns else F.lit(None).cast(t) for c, t in (("path", "string"), ("line_no", "int")))
        known = rows.where(F.col("metro_key").isNotNull() & F.col("zcta").isNotNull() & F.col("period").isNotNull())
        candidates.append(known.select(*KEY_COLUMNS, F.struct(
            "arrived_at", F.lit(-place).alias("place"), path.alias("path"), line.alias("line_no"), F.lit(name).alias("source"), *HISTORY_COLUMNS).alias("_row")))
    best = reduce(DataFrame.unionByName, candidates).groupBy(*KEY_COLUMNS).agg(
        F.max("_row").alias("_row"), F.count_distinct("_row.place").cast("int").alias("n_sources"))
    history = best.select(*KEY_COLUMNS, "_row.source", "_row.arrived_at", "n_sources", *[f"_row.{c}" for c in HISTORY_COLUMNS])
    return publish({"area_history": history}, root or fresh_folder(spark, "area-history"), ["metro_key"])["area_history"]
