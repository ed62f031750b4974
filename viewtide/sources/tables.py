"""The standard table layout of a page-view workspace.

A workspace folder holds one Parquet table per name:

* ``dump_lines`` -- ``file_name, line``: the lines of every dump file;
* ``dump_files`` -- ``file_name, size_bytes, arrived_at``: the dump folder listing;
* ``blacklist_lines`` -- ``line``: the raw blacklist file;
* ``former_blacklist_lines`` -- ``line``: that file before its last edit;
* ``completed_hours`` -- ``hour_ts, run_id, finished_at``: hours already reported;
* ``hour_requests`` -- requested backfill ranges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DUMP_LINES = "dump_lines"
DUMP_FILES = "dump_files"
BLACKLIST_LINES = "blacklist_lines"
FORMER_BLACKLIST_LINES = "former_blacklist_lines"
COMPLETED_HOURS = "completed_hours"
HOUR_REQUESTS = "hour_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the named table in a workspace folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table of a workspace folder."""
    return spark.read.parquet(table_path(tables_dir, name))
