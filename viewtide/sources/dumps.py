"""Reading hourly dump lines.

A dump folder holds one gzip text file per hour, named
``pageviews-yyyyMMdd-HH0000.gz``; the name is the only place the hour appears.
Dumps can be read straight from such a folder or from a table of
``(file_name, line)`` rows that already holds their lines.  Either way the
result is one row per line with the hour taken from the file name; files of any
other name (partial downloads, checksum lists) give no rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.hours import dump_hour_unchecked, is_dump_name
from viewtide.operators.sizing import broadcast_if_small


def read_dump_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of gzip or plain text dump files as ``(file_name, line)``.

    Pass the exact files of the hours wanted so no other file is opened; gzip
    is not splittable, so each file is one scan task.  Only a line feed ends a
    line, so a carriage return stays part of its line.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of ``(file_name, line)`` rows."""
    return spark.read.parquet(path).select("file_name", "line")


# Most dump names written into a plan as a literal set (about 0.6 MB of names,
# over two years of hourly dumps); beyond it the names are joined instead.
MAX_LITERAL_NAMES = 20_000


def dump_names(lines: DataFrame, max_names: int = MAX_LITERAL_NAMES) -> list[str] | None:
    """Names of the hourly dump files among ``lines``; None when there are too many.

    Only distinct file names reach the driver, at most ``max_names + 1`` of
    them, and the name check runs once per file instead of once per line.
    """
    found = lines.select("file_name").distinct().limit(max_names + 1).collect()
    if len(found) > max_names:
        return None
    catalog = lines.sparkSession.createDataFrame(
        [(r["file_name"],) for r in found], "file_name string"
    )
    return [r["file_name"] for r in catalog.where(is_dump_name(F.col("file_name"))).collect()]


def with_dump_hour(lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Keep lines of hourly dump files and add their ``hour_ts``.

    Returns ``hour_ts, file_name, line`` with every line unchanged (blank
    lines, tabs and carriage returns kept) and repeats kept.  With ``names``
    (the dump files among the lines, from ``dump_names``), the file filter is
    a set lookup that reaches the Parquet scan; without it (streams), every
    line's file name is checked.
    """
    if names is None:
        dumps = lines.where(is_dump_name(F.col("file_name")))
    else:
        dumps = lines.where(F.col("file_name").isin(names))
    return dumps.select(dump_hour_unchecked(F.col("file_name")).alias("hour_ts"), "file_name", "line")


def with_known_dump_hour(lines: DataFrame) -> DataFrame:
    """``hour_ts, file_name, line`` for lines read only from hourly dump files.

    For readers that opened exactly the dump files of chosen hours, so no
    file check is needed.
    """
    return lines.select(dump_hour_unchecked(F.col("file_name")).alias("hour_ts"), "file_name", "line")


def with_dump_hour_joined(lines: DataFrame) -> DataFrame:
    """``with_dump_hour`` for tables of very many files.

    The distinct dump names form a catalog that is checked once per file and
    semi-joined to the lines, broadcast only when measured small.
    """
    catalog = lines.select("file_name").distinct().where(is_dump_name(F.col("file_name")))
    dumps = lines.join(broadcast_if_small(catalog), ["file_name"], "left_semi")
    return dumps.select(dump_hour_unchecked(F.col("file_name")).alias("hour_ts"), "file_name", "line")


def load_hourly_dumps(lines: DataFrame) -> DataFrame:
    """Hourly dump lines of a batch table, listing its dump files first."""
    names = dump_names(lines)
    if names is None:
        return with_dump_hour_joined(lines)
    return with_dump_hour(lines, names)


def hour_of_dump_name(name: str) -> dt.datetime:
    """The hour of a name already known to be ``pageviews-yyyyMMdd-HH0000.gz``."""
    return dt.datetime.strptime(name[len("pageviews-") : len("pageviews-yyyyMMdd-HH")], "%Y%m%d-%H")


def list_dump_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The folder listing as ``file_name, size_bytes, arrived_at``.

    File contents are not read.  Zero-byte files are not listed, which
    treats them as missing.
    """
    listing = spark.read.format("binaryFile").load(folder)
    return listing.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
    )
