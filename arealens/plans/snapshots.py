"""Cleaning the landed area feed into the current area-month table.

The feed holds one row per delivery of an area's figures for a month. Cleaning types the text
columns, drops rows whose key or month cannot be read (they go to the quarantine), and keeps the
latest delivery of each (metro, area, month). Exact repeats collapse in the same aggregation, so the
whole job is one shuffle on the table key with map-side partial aggregation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import area_key, level_rank, ordered_level, parse_iso_date, parse_number
from ..schema import CLEAN_COLUMNS, KEY_COLUMNS, NUMERIC_COLUMNS
from ..sources.publish import publish
from ..sources.tables import fresh_folder, materialize, read_table

FEED = "area_snapshots"
# Complete quarterly deliveries of whole metros, in the layout of the feed.
QUARTERS = "quarter_extracts"

RAW_KEY_COLUMNS = ["metro_key", "ZCTA5CE", "period", "batch_id", "ingested_at"]
PAYLOAD_COLUMNS = [c for c in CLEAN_COLUMNS if c not in KEY_COLUMNS]


def typed_feed(raw: DataFrame) -> DataFrame:
    """Type every delivered row: area key, month, parsed income and segment; no rows dropped."""
    return raw.select(
        "metro_key",
        area_key(F.col("ZCTA5CE")).alias("zcta"),
        parse_iso_date(F.col("period")).alias("period"),
        "batch_id",
        "ingested_at",
        *NUMERIC_COLUMNS,
        parse_number(F.col("median_income")).alias("median_income"),
        ordered_level(F.col("income_segment")).alias("income_segment"),
        level_rank(F.col("income_segment")).alias("segment_rank"),
    )


def latest_delivery(typed: DataFrame, key=KEY_COLUMNS) -> DataFrame:
    """Keep one row per key: the latest ``ingested_at``, then the largest ``batch_id``.

    If rows are still tied, the first column in which they differ decides: the larger value wins,
    NULL being the smallest. So the result never depends on the order of arrival, and merging
    results of parts of the feed gives that of the whole feed.
    """
    order = [c for c in ("ingested_at", "batch_id") if c not in key]
    payload = order + [c for c in typed.columns if c not in (*key, *order)]
    rows = typed.groupBy(*key).agg(F.max(F.struct(*payload)).alias("_row"))
    return rows.select(*key, *[F.col(f"_row.{c}").alias(c) for c in typed.columns if c not in key])


def conflicting_keys(typed: DataFrame, key=KEY_COLUMNS) -> DataFrame:
    """Keys whose latest deliveries tie on ``ingested_at`` and ``batch_id`` but carry different values.

    Only hashes of the values are shuffled.
    """
    payload = [c for c in typed.columns if c not in (*key, "ingested_at", "batch_id")]
    # Hashing skips NULLs, so the places of the NULLs are hashed too.
    values = F.xxhash64(*[F.isnull(c) for c in payload], *payload)
    ties = typed.groupBy(*key, "ingested_at", "batch_id").agg((F.min(values) != F.max(values)).alias("_differ"))
    top = ties.groupBy(*key).agg(F.max(F.struct("ingested_at", "batch_id", "_differ")).alias("_top"))
    return top.where("_top._differ").select(*key, "_top.ingested_at", "_top.batch_id")


def readable(typed: DataFrame) -> DataFrame:
    """Typed rows whose area key and month could be read."""
    return typed.where(F.col("zcta").isNotNull() & F.col("period").isNotNull())


def clean_feed(raw: DataFrame) -> DataFrame:
    """The current clean table: one row per (metro_key, zcta, period), with the clean schema."""
    return latest_delivery(readable(typed_feed(raw))).select(*CLEAN_COLUMNS)


def reject_feed(raw: DataFrame) -> DataFrame:
    """Rows whose area key or month cannot be read, once per distinct delivered row, with a reason."""
    bad_key = area_key(F.col("ZCTA5CE")).isNull()
    bad_period = parse_iso_date(F.col("period")).isNull()
    return (
        raw.where(bad_key | bad_period)
        .dropDuplicates()
        .select(
            *RAW_KEY_COLUMNS,
            F.when(area_key(F.col("ZCTA5CE")).isNull(), F.lit("bad_key")).otherwise(F.lit("bad_period")).alias("reason"),
        )
    )


CLEAN_TABLE_SETTING = "arealens.cleanTable."


def _setting(base: str, feed: str) -> str:
    return CLEAN_TABLE_SETTING + hashlib.sha1(f"{base}/{feed}".encode("utf-8")).hexdigest()


def load_clean(spark: SparkSession, base: str, feed: str = FEED) -> DataFrame:
    """The clean table of the table ``feed`` under ``base``.

    When the session names a written clean table for it (see ``shared_clean_table``), it is
    read from there; otherwise the feed is read and cleaned.
    """
    path = spark.conf.get(_setting(base, feed), None)
    if path:
        return spark.read.parquet(path)
    # Written once: the feed is shuffled a single time, and every later branch of the job reads
    # only the columns it needs from the files.
    return materialize(clean_feed(read_table(spark, base, feed)), "clean")


class shared_clean_table:
    """Context in which jobs over ``base`` read one written copy of its clean table.

    Used by multi-table reports: the feed is cleaned once, written to the shared scratch folder,
    and every job of the report reads those files instead of cleaning again.
    """

    def __init__(self, spark: SparkSession, base: str, feed: str = FEED):
        self.spark, self.base, self.feed = spark, base, feed

    def __enter__(self) -> DataFrame:
        setting = _setting(self.base, self.feed)
        self.previous = self.spark.conf.get(setting, None)
        path = fresh_folder(self.spark, "clean")
        if self.previous:
            return self.spark.read.parquet(self.previous)
        clean_feed(read_table(self.spark, self.base, self.feed)).write.parquet(path)
        self.spark.conf.set(setting, path)
        return self.spark.read.parquet(path)

    def __exit__(self, *exc) -> None:
        if not self.previous:
            self.spark.conf.unset(_setting(self.base, self.feed))


# ---------------------------------------------------------------------------------------------
# Jobs


def snapshot_clean(spark: SparkSession, base: str) -> DataFrame:
    """Current clean area-month table: typed, deduplicated, latest correction applied."""
    return clean_feed(read_table(spark, base, FEED))


def snapshot_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined feed rows whose area key or period cannot be read, with the reason."""
    return reject_feed(read_table(spark, base, FEED))


def snapshot_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Area-months whose latest deliveries tie but disagree, with the ingest time and batch they share.

    The clean table holds the larger values of each; this list tells the supplier of the feed which
    area-months to deliver again.
    """
    return conflicting_keys(readable(typed_feed(read_table(spark, base, FEED))))


def publish_clean_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish the clean table and the quarantine of the feed, both partitioned by metro, and count their rows.

    The two datasets, and a third one with the conflicting area-months, are written as a new version
    under ``root`` that replaces the one before as a whole: metros that are no longer in the feed are gone. Returns one
    row per ``table_name`` ('clean' or 'quarantine') and metro, counted from what was written.
    """
    raw = read_table(spark, base, FEED)
    tables = {"clean": clean_feed(raw), "quarantine": reject_feed(raw), "conflicts": conflicting_keys(readable(typed_feed(raw)))}
    written = publish(tables, root or fresh_folder(spark, "clean-table"), ["metro_key"])
    counts = [written[name].groupBy("metro_key").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "metro_key", "n_rows") for name in ("clean", "quarantine")]
    return counts[0].unionByName(counts[1])


def area_revision_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each area-month with the time in which it was the current one.

    Rows valid at a time T are the clean table as it stood at T, so a past report can be rebuilt.
    """
    # Placed by area-month first: one shuffle serves the choice among ties and the numbering.
    typed = readable(typed_feed(read_table(spark, base, FEED))).repartition(*KEY_COLUMNS)
    versions = latest_delivery(typed, [*KEY_COLUMNS, "ingested_at"]).withColumnRenamed("ingested_at", "valid_from")
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("valid_from")
    following = F.lead("valid_from").over(w)
    return versions.select(*KEY_COLUMNS, F.row_number().over(w).alias("version"), "valid_from", following.alias("valid_to"),
                           following.isNull().alias("is_current"), *[c for c in PAYLOAD_COLUMNS if c != "ingested_at"])


def _text_map(raw: DataFrame, col: str) -> DataFrame:
    # Count each distinct text first, then parse the (few) distinct values.
    return raw.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))


def area_key_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered area-key text with its five-digit key and how often it occurs."""
    counts = _text_map(read_table(spark, base, FEED), "ZCTA5CE")
    return counts.select("raw", area_key(F.col("raw")).alias("zcta"), "n_rows")


def income_text_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered income text with its number, validity and frequency."""
    counts = _text_map(read_table(spark, base, FEED), "median_income")
    value = parse_number(F.col("raw"))
    return counts.select("raw", value.alias("value"), (value > 0).alias("valid"), "n_rows")


def period_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered period text with its snapshot date and frequency."""
    counts = _text_map(read_table(spark, base, FEED), "period")
    return counts.select("raw", parse_iso_date(F.col("raw")).alias("period"), "n_rows")


def metro_area_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows, distinct areas and periods per metro, plus a grand-total row."""
    clean = load_clean(spark, base)
    return (
        clean.rollup("metro_key")
        .agg(
            F.grouping("metro_key").cast("boolean").alias("is_total"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("zcta").alias("n_areas"),
            F.count_distinct("period").alias("n_periods"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .select("metro_key", "is_total", "n_rows", "n_areas", "n_periods", "first_period", "last_period")
    )
