"""Command line: run the layered refresh or a packaged job.

    python -m stratum refresh --tables DIR --warehouse DIR [--run-id ID] [--landing DIR]
    python -m stratum job NAME --tables DIR [--output DIR] [--show N]
    python -m stratum jobs

``refresh`` ingests ``DIR/ev_landed_docs.parquet`` (or, with ``--landing``, the
JSON files of a landing folder, compressed or not) into the warehouse, adopting
``DIR/ev_bronze_rows.parquet`` as existing Bronze rows on the first run, and
builds Silver, Gold, views and the audit; it prints the run's eight audit rows.
``job`` runs one packaged job of ``stratum.plans.jobs`` and either shows rows or
writes them as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone


def _jobs() -> dict:
    from stratum.plans import jobs

    skip = {"context", "layers", "fresh_warehouse"}
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and name not in skip and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stratum", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the full layered refresh into a warehouse")
    refresh.add_argument("--tables", required=True, help="folder holding ev_landed_docs and ev_bronze_rows as Parquet")
    refresh.add_argument("--warehouse", required=True, help="warehouse folder on a shared file system")
    refresh.add_argument("--run-id", default=None)
    refresh.add_argument("--landing", default=None, help="read landed JSON files from this folder instead")
    job = sub.add_parser("job", help="run one packaged job")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--output", default=None, help="write the result as Parquet to this new folder instead of showing it")
    job.add_argument("--show", type=int, default=20)
    sub.add_parser("jobs", help="list the packaged jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    from pyspark.sql import SparkSession

    from stratum.context import RunContext, configure_session

    spark = configure_session(SparkSession.builder.appName(f"stratum-{args.command}").getOrCreate())
    if args.command == "refresh":
        from stratum.plans import pipeline
        from stratum.sources.tables import Warehouse

        now = datetime.now(timezone.utc).replace(tzinfo=None)
        ctx = RunContext(now=now, run_id=args.run_id) if args.run_id else RunContext(now=now)
        tables = args.tables.rstrip("/")
        if args.landing:
            from stratum.sources.documents import read_landed_files

            landed = read_landed_files(spark, args.landing)
        else:
            landed = spark.read.parquet(f"{tables}/ev_landed_docs.parquet")
        prior = spark.read.parquet(f"{tables}/ev_bronze_rows.parquet")
        pipeline.run_full_refresh(Warehouse(spark, args.warehouse), landed, ctx, prior_rows=prior).show(truncate=False)
        return 0

    registry = _jobs()
    if args.name not in registry:
        print(f"unknown job {args.name!r}; see `python -m stratum jobs`", file=sys.stderr)
        return 2
    df = registry[args.name](spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
