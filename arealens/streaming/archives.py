"""Ingest extract archives continuously as files arrive.

The input is a streaming file listing (for a landing folder:
``spark.readStream.format("binaryFile").load(folder)``). Each micro-batch is parsed with the batch
ingest code; rows are written partitioned by metro_key and micro-batch id, overwriting that batch's
partitions on replay, and refused files go to the quarantine the same way. The checkpoint records
which batches are done, and a path already seen is dropped from later batches, so every file is
processed once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import archives as A
from ..sources.publish import gathered


def start_archive_stream(listing: DataFrame, rows_path: str, rejects_path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Start the archive ingest stream over the streaming ``listing``."""
    fresh = listing.select("path", "modificationTime", "length", "content").dropDuplicates(["path"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        raw = A.raw_cells(batch).persist()
        rows = A.typed_rows(raw).withColumn("ingest_batch", F.lit(batch_id))
        (gathered(rows, ["metro_key"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_batch", "metro_key").parquet(rows_path))
        A.rejects(raw, batch).withColumn("ingest_batch", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(rejects_path)
        raw.unpersist()

    return (fresh.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def ingested_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    cols = ["path", "line_no", "metro_key", "zcta", "period"] + A.NUMERIC_COLUMNS + ["median_income", "income_segment"]
    return spark.read.parquet(rows_path).select(*cols)


def quarantined(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.parquet(rejects_path).select("path", "metro_key", "length", "reason")
