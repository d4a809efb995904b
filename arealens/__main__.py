"""Run one job and write its result.

    python -m arealens aci.aci_tier_summary /data/tables /data/out/aci_tiers
    python -m arealens snapshots.snapshot_clean /data/tables /data/out/clean --partition-by metro_key

The job is named ``<module>.<function>`` of ``arealens.plans``; the tables folder holds the inputs
as ``<name>.parquet``. The session comes from ``spark-submit`` (or a local default).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function ``arealens.plans.<module>.<function>`` named by ``job``."""
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, e.g. aci.aci_tier_summary (got {job!r})")
    fn = getattr(importlib.import_module(f"arealens.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {name!r} in arealens.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m arealens", description="Run one job and write its result.")
    parser.add_argument("job", help="<module>.<function> of arealens.plans, e.g. aci.aci_tier_summary")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--partition-by", nargs="*", default=[])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"arealens {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables)
    writer = result.write.mode(args.mode)
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
