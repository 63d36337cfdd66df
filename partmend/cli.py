"""Command-line entry points for running the jobs with spark-submit.

    spark-submit --py-files partmend.zip partmend/cli.py repair \\
        --live db.readings --staged db.readings_staged --day 20250128 --limit 900

Every command validates its arguments before Spark reads anything, runs one
job, and prints a one-line JSON summary (counts and statuses only).
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from partmend.functions.counters import parse_limit
from partmend.jobs import dedup, index, repair, swap
from partmend.schemas import DEFAULT_DAY, DEFAULT_LIMIT


def _days(text: Sequence[str]) -> list[str]:
    out = []
    for token in text:
        day = token.removeprefix("partition=")
        if not (len(day) == 8 and day.isascii() and day.isdigit()):
            raise SystemExit(f"not a yyyyMMdd day: {token!r}")
        out.append(day)
    return out or [DEFAULT_DAY]


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="partmend", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("repair", help="filter one live day by the counter limit into staging")
    r.add_argument("--live", required=True)
    r.add_argument("--staged", required=True)
    r.add_argument("--staged-location")
    r.add_argument("--day", default=DEFAULT_DAY)
    r.add_argument("--limit", default=str(DEFAULT_LIMIT))

    ra = sub.add_parser("repair-all", help="filter every live day into staging in one scan")
    ra.add_argument("--live", required=True)
    ra.add_argument("--staged", required=True)
    ra.add_argument("--staged-location")
    ra.add_argument("--limit", default=str(DEFAULT_LIMIT))

    d = sub.add_parser("dedup", help="write listed days without exact repeats as clone folders")
    d.add_argument("--live", required=True)
    d.add_argument("--clone-base", required=True)
    d.add_argument("days", nargs="*")

    s = sub.add_parser("swap", help="back up live days and replace them with staged rows")
    s.add_argument("--live", required=True)
    s.add_argument("--staged", required=True)
    s.add_argument("--backup", required=True)
    s.add_argument("--allow-empty", action="store_true")
    s.add_argument("days", nargs="*")

    rc = sub.add_parser("recover", help="put live days back from their backup")
    rc.add_argument("--live", required=True)
    rc.add_argument("--backup", required=True)
    rc.add_argument("days", nargs="*")

    for name, text in (("bulk-replace", "replace documents by id"), ("bulk-merge", "merge documents by id")):
        b = sub.add_parser(name, help=text)
        b.add_argument("--index", required=True, help="index table")
        b.add_argument("--batches", required=True, help="write-batch table")
        b.add_argument("--state-path", required=True, help="fresh folder for the new index state")
        b.add_argument("--state-table")
        b.add_argument("--buckets", type=int)
        if name == "bulk-replace":
            b.add_argument("--export-path")
    return p


def run(argv: Sequence[str], spark: SparkSession | None = None) -> dict:
    """Run one command and return its summary."""
    args = _parser().parse_args(list(argv))
    if getattr(args, "limit", None) is not None:
        try:
            args.limit = parse_limit(args.limit)
        except ValueError as err:
            raise SystemExit(str(err)) from None
    days = _days(args.days) if hasattr(args, "days") else None
    spark = spark or SparkSession.builder.appName(f"partmend-{args.command}").getOrCreate()

    if args.command == "repair":
        rep = repair.repair_counters_job(spark, args.live, args.staged, args.day, args.limit, args.staged_location)
        return {"partition": rep.partition, "rows_before": rep.rows_before, "rows_after": rep.rows_after}
    if args.command == "repair-all":
        audit = repair.repair_all_partitions_job(spark, args.live, args.staged, args.limit, args.staged_location)
        return {"partitions": [r.asDict() for r in audit.collect()]}
    if args.command == "dedup":
        return {"rows": dedup.dedup_partitions_job(spark, args.live, days, args.clone_base)}
    if args.command == "swap":
        statuses = swap.swap_partitions_job(spark, args.live, args.staged, args.backup, days, args.allow_empty)
        return {"statuses": {s.partition: s.status for s in statuses}}
    if args.command == "recover":
        return {"statuses": [list(t) for t in swap.recover_interrupted_swap(spark, args.live, args.backup, days)]}
    batches = spark.table(args.batches)
    if args.command == "bulk-replace":
        rep = index.bulk_replace_job(
            spark, args.index, batches, args.state_path, args.export_path,
            state_table=args.state_table, buckets=args.buckets,
        )
    else:
        rep = index.bulk_merge_job(spark, args.index, batches, args.state_path, args.state_table, args.buckets)
    return {"inserted": rep.inserted, "updated": rep.updated, "failed": rep.failed, "indexed": rep.indexed,
            "state_path": rep.state_path}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line and print its JSON summary."""
    print(json.dumps(run(sys.argv[1:] if argv is None else argv)))


if __name__ == "__main__":
    main()
