import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from arealens.functions.parse import area_key, parse_iso_date, parse_number
from arealens.plans import snapshots as S


def test_parsers_on_odd_text(spark):
    df = spark.createDataFrame(
        [(" 1.5 ", "2025-09-30", "2134"), ("1,200", "09/30/2025", "ZCTA5 90210"), ("1e3", "x", "75001.0"),
         ("1d", "2019-13-40", "123456"), ("?", "0000-00-00", " 02134"), ("", "2024-02-29", None),
         ("NaN", "2023-02-29", "2134.0"), ("-666666666", None, "57311.0")],
        "num string, per string, key string",
    )
    out = df.select(parse_number(F.col("num")).alias("n"), parse_iso_date(F.col("per")).alias("p"),
                    area_key(F.col("key")).alias("k")).collect()
    assert [r.n for r in out] == [1.5, None, 1000.0, None, None, None, None, -666666666.0]
    assert [r.p for r in out] == [dt.datetime(2025, 9, 30), None, None, None, None, dt.datetime(2024, 2, 29), None, None]
    assert [r.k for r in out] == [None, "90210", "75001", "12345", "02134", None, None, "57311"]


def test_larger_values_win_a_tie(spark):
    # Deliveries with the same ingest time and batch but different values: made up for the test.
    t = dt.datetime(2020, 2, 1)
    rows = [("m", "1", 1, t, 0.3, "b"), ("m", "1", 1, t, None, "z"), ("m", "1", 1, t, 0.3, "é"), ("m", "1", 1, t, 0.3, None),
            ("m", "2", 1, t, 0.1, "a"), ("m", "2", 1, t, float("nan"), None), ("m", "2", 1, t, 9.0, "z"),
            ("m", "3", 1, t, 5.0, "a"), ("m", "3", 1, t, 5.0, "a"), ("m", "3", 0, t, 7.0, "a"),
            ("m", "4", 1, t, 5.0, "a"), ("m", "4", 1, t, 6.0, "a"), ("m", "4", 2, t, 1.0, None)]
    df = spark.createDataFrame(rows, "metro_key string, zcta string, batch_id long, ingested_at timestamp, v double, s string")
    key = ["metro_key", "zcta"]
    got = {r.zcta: (r.v, r.s) for r in S.latest_delivery(df, key).collect()}
    assert got["1"] == (0.3, "é") and math.isnan(got["2"][0]) and got["3"] == (5.0, "a") and got["4"] == (1.0, None)
    # Only the latest deliveries count as a conflict, and NULLs in other places are different values.
    assert sorted(r.zcta for r in S.conflicting_keys(df, key).collect()) == ["1", "2"]
    swapped = spark.createDataFrame([("m", "1", 1, t, 1.0, None), ("m", "1", 1, t, None, 1.0)],
                                    "metro_key string, zcta string, batch_id long, ingested_at timestamp, v double, w double")
    assert S.conflicting_keys(swapped, key).count() == 1


def test_latest_delivery_wins_and_repeats_collapse(spark):
    rows = [("m", "12345", "2020-01-31", 1, dt.datetime(2020, 2, 1), 0.3),
            ("m", "12345", "2020-01-31", 1, dt.datetime(2020, 2, 1), 0.3),
            ("m", "12345", "2020-01-31", 2, dt.datetime(2020, 2, 1), 0.5),
            ("m", "12345", "2020-01-31", 9, dt.datetime(2020, 1, 1), 0.9)]
    df = spark.createDataFrame(rows, "metro_key string, zcta string, period string, batch_id long, ingested_at timestamp, v double")
    out = S.latest_delivery(df).collect()
    assert len(out) == 1 and out[0].v == 0.5 and out[0].batch_id == 2
