"""Command line: run the daily job.

    python -m faretap daily --tables DIR --out DIR [--mode append|replace_days]
                            [--input-format parquet|csv] [--time-format PATTERN]
                            [--master local[*]] [--load-time "2026-04-01 07:00:00"]

``--tables`` holds the input tables as Parquet (``bus_taps``, ``shelter_taps``,
``bus_assignments``, ``routes``, ``shelter_corridors``).  Below ``--out`` the
job writes ``staging/``, ``csv/`` (one header CSV per report), ``tables/``
(the stored report tables, laid out by day) and ``run/`` (this run's reports).
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from faretap.plans.job import run_daily_job
from faretap.session import build_session, checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faretap")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="ingest, clean, report and store one day's run")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--mode", choices=["append", "replace_days"], default="append")
    daily.add_argument("--master", default=None)
    daily.add_argument("--load-time", default=None)
    daily.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    daily.add_argument("--time-format", default=None)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master) if args.master else build_session()
    checkpoint_dir(spark)
    load_time = dt.datetime.fromisoformat(args.load_time) if args.load_time else None
    out = args.out.rstrip("/")
    result = run_daily_job(
        spark,
        args.tables,
        staging_dir=f"{out}/staging",
        csv_dir=f"{out}/csv",
        store_dir=f"{out}/tables",
        run_dir=f"{out}/run",
        mode=args.mode,
        load_time=load_time,
        input_format=args.input_format,
        time_format=args.time_format,
    )
    for row in result.groupBy("report").count().orderBy("report").collect():
        logging.getLogger("faretap").info("%s: %d rows", row["report"], row["count"])


if __name__ == "__main__":
    main()
