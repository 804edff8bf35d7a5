"""Command-line entry points for the loads and reports.

    python -m meterline.cli ingest-yellow-csv --tables DIR --warehouse DIR [--batch-size N]
    python -m meterline.cli ingest-green --tables DIR --warehouse DIR --month YYYY-MM [--batch-size N]
    python -m meterline.cli load-month --tables DIR --warehouse DIR --service yellow --year Y --month M [--style relational|warehouse]
    python -m meterline.cli backfill --tables DIR --warehouse DIR [--service S] [--first YYYY-MM] [--last YYYY-MM]
    python -m meterline.cli incremental-load --landing DIR --target DIR --checkpoint DIR [--service S]
    python -m meterline.cli stream-csv --landing DIR --target DIR --quarantine DIR --checkpoint DIR
    python -m meterline.cli report NAME --tables DIR --out DIR

``--tables`` is the folder holding the input tables (``<name>.parquet``). ``report``
runs a report by name (any function of ``meterline.plans.trip_reports``,
``products``, ``registry`` or ``retrieval`` taking only the session and the tables
folder) and writes its result as Parquet. The Spark master and settings come from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import json

from meterline.plans import csv_reports, loads, products, registry, retrieval, trip_reports
from meterline.session import build_session
from meterline.streaming import file_loads

REPORT_MODULES = (trip_reports, products, registry, retrieval)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if fn is None or name.startswith("_") or not callable(fn):
            continue
        params = list(inspect.signature(fn).parameters.values())
        if len(params) >= 2 and all(p.default is not inspect.Parameter.empty for p in params[2:]):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterline")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest-yellow-csv", help="replace the yellow table from the raw CSV lines")
    p.add_argument("--tables", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--batch-size", type=int, default=100_000)

    p = sub.add_parser("ingest-green", help="replace the zone table and one month's green table")
    p.add_argument("--tables", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--month", required=True)
    p.add_argument("--batch-size", type=int, default=100_000)

    p = sub.add_parser("load-month", help="merge one monthly file into its target")
    p.add_argument("--tables", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--service", default="yellow", choices=["yellow", "green"])
    p.add_argument("--year", type=int, required=True)
    p.add_argument("--month", type=int, required=True)
    p.add_argument("--style", default="relational", choices=["relational", "warehouse"])

    p = sub.add_parser("backfill", help="load a range of months in one pass")
    p.add_argument("--tables", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--service", default="yellow", choices=["yellow", "green"])
    p.add_argument("--first")
    p.add_argument("--last")

    p = sub.add_parser("incremental-load", help="merge newly landed trip files into the target")
    p.add_argument("--landing", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--service", default="yellow", choices=["yellow", "green"])

    p = sub.add_parser("stream-csv", help="parse newly landed CSV line files")
    p.add_argument("--landing", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)

    p = sub.add_parser("report", help="run a report and write it as Parquet")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"meterline-{args.command}")

    if args.command == "ingest-yellow-csv":
        table = csv_reports.ingest_yellow_csv(spark, args.tables, args.warehouse, args.batch_size)
        print(json.dumps({"rows": table.count()}))
    elif args.command == "ingest-green":
        table = loads.ingest_green_parquet_with_zones(spark, args.tables, args.warehouse,
                                                      args.month, args.batch_size)
        print(json.dumps({"rows": table.count()}))
    elif args.command == "load-month":
        load = loads.load_month_relational if args.style == "relational" else loads.load_month_warehouse
        print(json.dumps(load(spark, args.tables, args.warehouse, args.service, args.year, args.month)))
    elif args.command == "backfill":
        table = loads.backfill_months(spark, args.tables, args.warehouse, args.service,
                                      args.first, args.last)
        print(json.dumps({"rows": table.count()}))
    elif args.command == "incremental-load":
        table = file_loads.incremental_file_load(spark, args.landing, args.target, args.checkpoint,
                                                 args.service)
        print(json.dumps({"rows": table.count()}))
    elif args.command == "stream-csv":
        table = file_loads.streaming_csv_ingest(spark, args.landing, args.target, args.quarantine,
                                                args.checkpoint)
        print(json.dumps({"rows": table.count()}))
    elif args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
