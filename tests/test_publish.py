import os

import pytest


def _counts(manifest):
    return {(r.table_name, r.metro_key): r.n_rows for r in manifest.collect()}


def test_command_line_runner(spark, small_dir, scratch_dir):
    from arealens.__main__ import main, resolve
    from arealens.plans import segments

    out = os.path.join(scratch_dir, "shares")
    main(["segments.quadrant_shares", small_dir, out, "--partition-by", "metro_key"])
    want = segments.quadrant_shares(spark, small_dir)
    got = spark.read.parquet(out).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    with pytest.raises(SystemExit):
        resolve("no_module_given")
