"""Command line: run one audit job and write or show its result.

    python -m chargewatch weekly_audit_run --data /path/to/tables --as-of 2024-03-20
    python -m chargewatch usage_per_user --data /path/to/tables --show 20

Jobs that write (the weekly audit, exports, stores) put their files under
``spark.checkpoint.dir``; ``--output`` writes any job's rows as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from chargewatch.plans import jobs, stores


def _job(name: str):
    fn = getattr(jobs, name, None) or getattr(stores, name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job: {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chargewatch")
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--as-of", help="review date (YYYY-MM-DD); the week before it is audited")
    parser.add_argument("--output", help="write the rows as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"chargewatch-{args.job}").getOrCreate()
    fn = _job(args.job)
    kwargs = {}
    if "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = (
            date.fromisoformat(args.as_of) if args.as_of else datetime.now(timezone.utc).date()
        )
    df = fn(spark, args.data, **kwargs)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
