"""Command line: run the daily reports, one report, or an ingest.

    python -m storelens daily-run --input /data/exports --output /data/reports --as-of 2026-07-01
    python -m storelens report reorder_report --input /data/exports --output /data/reports
    python -m storelens ingest sales_lines --input /data/exports --output /data/history

``--input`` holds ``<dataset>.parquet`` per dataset.  The session comes from
``spark-submit`` (master, memory and ``spark.checkpoint.dir`` set there);
``--large`` applies the settings for a large cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt

from storelens.plans import runs
from storelens.policy import DEFAULT_AS_OF
from storelens.session import LARGE_CLUSTER_SETTINGS
from storelens.sources import ingest
from storelens.sources.tables import Tables

REPORTS = {name: run for name, run in vars(runs).items() if name.startswith("run_")}
INGESTS = {
    "product_export": ingest.ingest_product_export,
    "sales_lines": ingest.ingest_sales_lines,
    "purchase_lines": ingest.ingest_purchase_lines,
    "order_list": ingest.ingest_order_list,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storelens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily-run", "report", "ingest"):
        p = sub.add_parser(name)
        if name == "report":
            p.add_argument("report", choices=sorted(n[len("run_"):] for n in REPORTS))
        if name == "ingest":
            p.add_argument("dataset", choices=sorted(INGESTS))
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(sep=" "))
        p.add_argument("--large", action="store_true")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"storelens {args.command}")
    if args.large:
        for key, value in LARGE_CLUSTER_SETTINGS.items():
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    tables = Tables.from_folder(spark, args.input)
    as_of = dt.datetime.fromisoformat(args.as_of)
    if args.command == "daily-run":
        runs.daily_report_run(tables, args.output, as_of).show(truncate=False)
    elif args.command == "report":
        written = REPORTS["run_" + args.report](tables, args.output, as_of)
        print(f"{args.report}: {written.count()} rows")
    else:
        if args.dataset == "product_export":
            rows = INGESTS[args.dataset](tables.get(args.dataset), args.output, as_of.date())
        else:
            rows = INGESTS[args.dataset](tables.get(args.dataset), args.output)
        print(f"{args.dataset}: {rows.count()} rows")


if __name__ == "__main__":
    main()
