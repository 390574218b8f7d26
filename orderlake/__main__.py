"""Command line: ``python -m orderlake JOB SOURCE_DIR [options]``; ``--help`` lists them.

Runs one job (see ``orderlake.plans.jobs``) on a source folder with a session
built from ``orderlake.session``. The ``quality_gate`` job exits with status 1
when any staging check failed, after printing the failures.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from orderlake.operators.quality import QualityGateError, enforce_gate
from orderlake.plans import jobs, pipeline
from orderlake.plans.context import MAINTAINED_CONF
from orderlake.session import build_session
from orderlake.streaming import order_streams

STREAM_JOBS = {
    "stream_sales_daily": order_streams.stream_sales_daily,
    "stream_ingest_order_items": order_streams.stream_ingest_order_items,
}
CONTINUOUS_STARTERS = {
    "stream_sales_daily": order_streams.start_sales_daily,
    "stream_ingest_order_items": order_streams.start_order_items_ingest,
}
# Numbers that generate_shop_window takes.
GENERATED = {
    "customers": "how many customers to make",
    "products": "how many products to make",
    "orders": "how many orders to make",
    "seed": "what all random draws follow from",
}


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    names = [n for n, f in vars(jobs).items() if callable(f) and not n.startswith("_") and f.__module__ == jobs.__name__]
    return sorted(names + list(STREAM_JOBS))


def main(argv: list[str] | None = None) -> int:
    """Run one job; returns the process exit status."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument(
        "--continuous",
        action="store_true",
        help="for the streaming jobs: keep running, picking up new files every minute, instead of draining and stopping",
    )
    parser.add_argument("--run-id", help="for full_refresh_run: resume the stopped run of this id")
    parser.add_argument("--sql", help="for adhoc_query and check_custom: the query to run")
    parser.add_argument("--start", help="for jobs on a window of orders: its first moment in UTC, e.g. '2025-07-01 00:00:00'")
    parser.add_argument("--end", help="for jobs on a window of orders: its last moment in UTC")
    for number in GENERATED:
        parser.add_argument(f"--{number}", type=int, help=f"for generate_shop_window: {GENERATED[number]}")
    parser.add_argument(
        "--maintained",
        action="store_true",
        help="start from the tables as earlier upserts, deletes and reloads left them, not from the source folder",
    )
    args = parser.parse_args(argv)
    options = {}
    if args.job == "full_refresh_run":
        options["run_id"] = args.run_id or pipeline.new_run_id()
        print(f"run id: {options['run_id']}", file=sys.stderr)
    elif args.run_id:
        parser.error("--run-id is for full_refresh_run")
    if args.sql and args.job not in ("adhoc_query", "check_custom"):
        parser.error("--sql is for adhoc_query and check_custom")
    if args.sql:
        options["sql"] = args.sql
    job = STREAM_JOBS.get(args.job) or getattr(jobs, args.job)
    if args.start or args.end:
        if not (args.start and args.end and "start" in signature(job).parameters):
            parser.error("--start and --end go together, for jobs on a window of orders")
        options |= {"start": args.start, "end": args.end}
    numbers = {name: getattr(args, name) for name in GENERATED if getattr(args, name) is not None}
    if numbers and args.job != "generate_shop_window":
        parser.error(f"--{next(iter(numbers))} is for generate_shop_window")
    options |= numbers

    spark = build_session(f"orderlake-{args.job}", master=args.master).newSession()
    spark.conf.set(MAINTAINED_CONF, str(args.maintained).lower())
    if args.continuous and args.job in CONTINUOUS_STARTERS:
        query, _ = CONTINUOUS_STARTERS[args.job](spark, args.source_dir, available_now=False)
        query.awaitTermination()
        return 0
    result = job(spark, args.source_dir, **options)
    if args.show:
        result.show(args.show, truncate=False)
    if args.job == "quality_gate":
        try:
            enforce_gate(result)
        except QualityGateError as err:
            print(err, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
