"""Command line: run a pipeline stage or publish one dataset for an input folder.

    python -m touchcredit end_to_end --input /data/marketing --store /shared/touchcredit
    python -m touchcredit query kpi_master --input /data/marketing --out /shared/exports/kpi_master

The input folder holds touch_logs, crm_records and spend_summary (Parquet, or
headed CSV with --format csv). Tables are written under --store (default: the
folder named by spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from touchcredit.plans import incremental, jobs, queries
from touchcredit.plans.workload import Workload
from touchcredit.sources.store import STORE_ROOT_CONF

STAGES = {
    "ingest": jobs.ingest_clean,
    "attribution": jobs.attribution,
    "kpi_star": jobs.kpi_star,
    "end_to_end": jobs.end_to_end,
    "export_star": jobs.export_star,
    "campaigns": jobs.campaign_run,
    "unify_labels": jobs.unify_labels,
}


def _query(name: str):
    for module in (queries, jobs, incremental):
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchcredit")
    parser.add_argument("command", choices=[*STAGES, "query"])
    parser.add_argument("name", nargs="?", help="dataset name, for 'query'")
    parser.add_argument("--input", required=True, help="folder with the three raw tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--store", help="root folder for stored tables")
    parser.add_argument("--out", help="for 'query': write the dataset here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"touchcredit-{args.command}").config("spark.sql.adaptive.enabled", "true")
    if args.store:
        builder = builder.config(STORE_ROOT_CONF, args.store)
    spark = builder.getOrCreate()
    if args.store and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{args.store.rstrip('/')}/checkpoints")
    if args.command == "query":
        if not args.name:
            raise SystemExit("query needs a dataset name")
        df = _query(args.name)(spark, args.input)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return
    STAGES[args.command](Workload(spark, args.input, fmt=args.format)).show(50, truncate=False)


if __name__ == "__main__":
    main()
