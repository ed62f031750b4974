"""Reading the blacklist of ``(domain, page)`` keys.

The blacklist file uses the dump line format, but only its first two fields
count: further fields are ignored, even when they are not numbers.  A line with
no page (``xy`` or ``xy ``) yields the key ``(xy, "")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.lines import DOMAIN, PAGE, split_fields, text_field


def read_blacklist_file(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines of a blacklist text file as a ``line`` column."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def blacklist_keys(blacklist_lines: DataFrame) -> DataFrame:
    """One ``(domain, page)`` row per blacklist line, repeats kept."""
    fields = split_fields(F.col("line"))
    return blacklist_lines.select(
        text_field(fields, DOMAIN).alias("domain"), text_field(fields, PAGE).alias("page")
    )
