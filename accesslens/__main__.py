"""Command line: run a named report or the incremental pipeline.

    python -m accesslens [--ui] report <name> --tables DIR --out DIR
    python -m accesslens [--ui] pipeline --landing DIR --root DIR [--once]
    python -m accesslens list

``report`` runs one job of :mod:`accesslens.plans.reports` over the stored
tables in ``--tables`` and writes its result as Parquet to ``--out`` (a new
folder).  ``pipeline`` runs both incremental hops: with ``--once`` it loads
and flattens everything present and stops (for a scheduler); without it the
hops keep running on a one-minute trigger until stopped.  Submit it with
``spark-submit -m`` or run it under ``python -m`` with a configured
``SparkSession``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from accesslens.plans import reports
from accesslens.streaming import pipeline


def report_names() -> list[str]:
    """Public report jobs: functions of (spark, tables_dir) in the plans module."""
    out = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ == reports.__name__ and not name.startswith("_"):
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="accesslens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report job")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--out", required=True, help="new folder for the result")
    pipe = sub.add_parser("pipeline", help="run the landing -> raw -> clean hops")
    pipe.add_argument("--landing", required=True)
    pipe.add_argument("--root", required=True, help="folder for the raw, clean and quarantine tables")
    pipe.add_argument("--once", action="store_true", help="process what is present, then stop")
    sub.add_parser("list", help="list report names")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return
    spark = (
        SparkSession.builder.appName(f"accesslens-{args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.command == "report":
        getattr(reports, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    paths = pipeline.PipelinePaths.under(args.root, args.landing)
    if args.once:
        pipeline.ingest_available(spark, paths)
        pipeline.flatten_available(spark, paths)
        return
    queries = [pipeline.start_ingest(spark, paths), *pipeline.start_flatten(spark, paths)]
    spark.streams.awaitAnyTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


if __name__ == "__main__":
    main()
