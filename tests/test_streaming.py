import datetime as dt
import io
import os
import zipfile

from arealens.plans.snapshots import clean_feed, latest_delivery
from arealens.schema import CLEAN_COLUMNS
from arealens.streaming import archives as SA
from arealens.streaming import snapshots as SS
from arealens.streaming.upserts import UpsertTable

FEED_SCHEMA = "metro_key string, ZCTA5CE string, period string, batch_id long, ingested_at timestamp, zori double, median_income string, income_segment string"


def _feed(spark, rows):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    # The stream reads the full feed layout; missing measure columns are NULL.
    from arealens.schema import NUMERIC_COLUMNS
    from pyspark.sql import functions as F

    for c in NUMERIC_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    cols = ["metro_key", "ZCTA5CE", "period", "batch_id", "ingested_at", *NUMERIC_COLUMNS, "median_income", "income_segment"]
    return df.select(*cols)


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)


def test_snapshot_stream_restarts_without_loss_or_double_counting(spark, scratch_dir):
    t = dt.datetime
    # Made-up deliveries: a correction, a late older delivery, an exact repeat and a bad key.
    first = [("m", "12345", "2020-01-31", 1, t(2020, 2, 10), 1000.0, "50000", "Low"),
             ("m", "22222", "2020-01-31", 1, t(2020, 2, 10), 1100.0, "?", "Medium")]
    second = [("m", "12345", "2020-01-31", 2, t(2020, 3, 1), 1200.0, "51000", "Low"),
              ("m", "abc", "2020-01-31", 2, t(2020, 3, 1), 900.0, "1", "High")]
    late = [("m", "12345", "2020-01-31", 0, t(2020, 2, 1), 1.0, "1", "High"),
            ("m", "22222", "2020-01-31", 1, t(2020, 2, 10), 1100.0, "?", "Medium")]
    landing, table, rejects, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "rejects", "ckpt"))
    schema = _feed(spark, first).schema
    _feed(spark, first).write.parquet(os.path.join(landing, "a"))
    SS.start_snapshot_stream(_stream(spark, landing, schema), table, rejects, ckpt).awaitTermination()
    assert SS.current_table(spark, table).count() == 2
    # Restart on the same checkpoint after more files land.
    _feed(spark, second).write.parquet(os.path.join(landing, "b"))
    _feed(spark, late).write.parquet(os.path.join(landing, "c"))
    SS.start_snapshot_stream(_stream(spark, landing, schema), table, rejects, ckpt).awaitTermination()
    got = SS.current_table(spark, table)
    want = clean_feed(_feed(spark, first + second + late))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    row = got.where("zcta = '12345'").collect()[0]
    assert row.batch_id == 2 and row.zori == 1200.0
    assert [x.reason for x in SS.quarantine(spark, rejects).collect()] == ["bad_key"]


def _months(n, batch, rent):
    day = dt.datetime(2020, 3, 1)
    return [("m", f"{10000 + i}", "2020-01-31", batch, day, rent + i, "50000", "Low") for i in range(n)]


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    merged = UpsertTable(spark, scratch_dir, lambda rows: latest_delivery(rows).select(*CLEAN_COLUMNS), ["metro_key"], compact_every=2)
    first, second = clean_feed(_feed(spark, _months(3, 1, 10.0))), clean_feed(_feed(spark, _months(4, 2, 20.0)))
    for rows, number in ((first, 0), (first, 0), (second, 1), (second, 1), (first, 1)):
        merged.write(rows, number)
    assert sorted(r.zori for r in merged.read().collect()) == [20.0, 21.0, 22.0, 23.0]


def _zip(text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("x.csv", text)
    return buf.getvalue()


def test_archive_stream_writes_one_file_per_metro_and_batch(spark, scratch_dir):
    # Made-up extract files.
    content = bytearray(_zip("ZCTA5CE,period,zori\n12345,2020-12-31,1000\n"))
    files = [(f"file:/d/m{i % 2}/{i}.zip", dt.datetime(2021, 1, 5), len(content), content) for i in range(24)]
    listing = spark.createDataFrame(files, "path string, modificationTime timestamp, length long, content binary")
    landing, rows_path, rej, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "rows", "rejects", "ckpt"))
    listing.coalesce(1).write.parquet(landing)
    SA.start_archive_stream(_stream(spark, landing, listing.schema), rows_path, rej, ckpt).awaitTermination()
    got = SA.ingested_rows(spark, rows_path)
    assert got.count() == 24 and len(got.inputFiles()) == 2
