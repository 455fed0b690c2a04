"""Command line: ``python -m fleetlog <job> --root <folder> [options]``.

Jobs run with the gate on, so a failed validation exits non-zero and names the tables.
Results that are tables are shown (``--show``) or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from fleetlog.operators.reconcile import ValidationFailed
from fleetlog.plans import daily, defaults, landing, reconciliation


def _date(text: str) -> dt.date:
    return dt.datetime.strptime(text, "%Y-%m-%d").date()


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="fleetlog", description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=["run-daily", "validate-day", "repromote-stale-days", "reconcile", "consume-and-land"])
    ap.add_argument("--root", required=True, help="folder holding the pipeline's tables as <name>.parquet")
    ap.add_argument("--warehouse", default=None, help="folder of the lasting warehouse; without it, the run uses one of its own")
    ap.add_argument("--dt", default=defaults.DAY, help="day to process, yyyyMMdd")
    ap.add_argument("--tables", default=",".join(defaults.TABLES), help="comma-separated log types")
    ap.add_argument("--anchor", type=_date, default=None, help="anchor of the provisioned days, yyyy-MM-dd")
    ap.add_argument("--out", default=None, help="write the result here as Parquet")
    ap.add_argument("--show", action="store_true", help="print the result")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"fleetlog-{args.job}").getOrCreate()
    tables = [t for t in args.tables.split(",") if t]
    try:
        if args.job == "run-daily":
            anchor = args.anchor or dt.datetime.strptime(args.dt, "%Y%m%d").date()
            result = daily.run_daily(spark, args.root, dt=args.dt, tables=tables, anchor=anchor, warehouse=args.warehouse)
        elif args.job == "validate-day":
            result = daily.validate_day(spark, args.root, dt=args.dt, tables=tables, warehouse=args.warehouse)
        elif args.job == "repromote-stale-days":
            result = daily.repromote_stale_days(spark, args.root, tables=tables, warehouse=args.warehouse)
        elif args.job == "reconcile":
            result = reconciliation.reconcile_all_days(spark, args.root, tables=tables)
        else:
            result = landing.consume_and_land(spark, args.root, tables=tables)
    except ValidationFailed as exc:
        print(f"validation failed: {exc}", file=sys.stderr)
        return 2
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
