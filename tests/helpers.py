"""Small tables built inside tests."""

from __future__ import annotations

import os

DUMP = "pageviews-20190501-230000.gz"


def dump_lines_df(spark, lines, file_name=DUMP):
    return spark.createDataFrame([(file_name, line) for line in lines], "file_name string, line string")


def write_workspace(spark, root, *, dump_lines=(), blacklist=(), completed=(), requests=(), files=()):
    """Write a workspace folder of Parquet tables for the jobs."""
    tables = {
        "dump_lines": (list(dump_lines), "file_name string, line string"),
        "blacklist_lines": ([(x,) for x in blacklist], "line string"),
        "completed_hours": (
            list(completed),
            "hour_ts timestamp_ntz, run_id bigint, finished_at timestamp_ntz",
        ),
        "hour_requests": (
            list(requests),
            "request_id bigint, start_text string, end_text string, match_mode string, "
            "on_missing string, requested_at timestamp_ntz",
        ),
        "dump_files": (
            list(files),
            "file_name string, size_bytes bigint, arrived_at timestamp_ntz",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return str(root)
