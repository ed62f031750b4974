"""Command line: run a backfill over a folder of dump files.

    spark-submit --py-files viewtide.zip viewtide/__main__.py backfill --start 2019-05-01:23 --end 2019-05-02:01 \\
        --dumps /data/pageviews --blacklist /data/blacklist_domains_and_pages \\
        --output /data/result [--match domain] [--on-missing skip]

Reports land in ``<output>/reports/lines/hour=yyyyMMdd-HH`` (text) and
``<output>/reports/rows`` (ranked rows); completed hours in
``<output>/completed``.  The session is the one ``spark-submit`` provides.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from viewtide.functions.hours import DEFAULT_BASE_URL
from viewtide.plans import backfill
from viewtide.sources.blacklist import blacklist_keys, read_blacklist_file
from viewtide.sources.dumps import list_dump_folder


def parser() -> argparse.ArgumentParser:
    """The command-line options."""
    top = argparse.ArgumentParser(prog="viewtide")
    commands = top.add_subparsers(dest="command", required=True)
    run = commands.add_parser("backfill", help="report every pending hour of a range")
    run.add_argument("--start", required=True, help="first hour, yyyy-M-d:H")
    run.add_argument("--end", required=True, help="end hour (exclusive), yyyy-M-d:H")
    run.add_argument("--dumps", required=True, help="folder of pageviews-yyyyMMdd-HH0000.gz files")
    run.add_argument("--blacklist", required=True, help="blacklist file, one 'domain page' per line")
    run.add_argument("--output", required=True, help="folder for reports and progress")
    run.add_argument("--match", choices=["exact", "domain"], default="exact")
    run.add_argument("--on-missing", choices=["fail", "skip"], default="fail")
    run.add_argument("--run-id", type=int, default=0)
    run.add_argument("--base-url", default=DEFAULT_BASE_URL)
    return top


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> backfill.BackfillRun:
    """Run the command; ``spark`` defaults to the active or a new session."""
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("viewtide-backfill").getOrCreate()
    outcome = backfill.run_backfill(
        spark,
        args.start,
        args.end,
        backfill.folder_line_reader(spark, args.dumps),
        list_dump_folder(spark, args.dumps),
        blacklist_keys(read_blacklist_file(spark, args.blacklist)),
        os.path.join(args.output, "completed"),
        os.path.join(args.output, "reports"),
        match=args.match,
        on_missing=args.on_missing,
        run_id=args.run_id,
        base_url=args.base_url,
    )
    print(
        f"{len(outcome.processed)} hours reported, "
        f"{len(outcome.requested) - len(outcome.processed) - len(outcome.skipped_missing)} already done, "
        f"{len(outcome.skipped_missing)} missing and skipped"
    )
    return outcome


if __name__ == "__main__":
    main(sys.argv[1:])
