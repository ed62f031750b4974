"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
TASK_INPUT_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
V1_SOURCES_KEY = "spark.sql.sources.useV1SourceList"
FOOTER_COUNTS_KEY = "spark.sql.parquet.aggregatePushdown"

# Settings for a local session (tests, examples).  On a cluster the
# deployment owns the session; the jobs only need AQE, which is on by default.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, app_name: str = "viewtide") -> SparkSession:
    """A local session with the settings above (tests, examples)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``.  Only a local session that names none
    gets a fresh local folder (registered for the rest of the session); a
    cluster session without one is an error.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors; "
            "a machine-local folder would not survive the loss of this machine"
        )
    local = tempfile.mkdtemp(prefix="viewtide-checkpoints-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's outputs inside the shared folder."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Cuts the lineage before a step that reads its input many times (an
    iterative model) or in several jobs, so the source is scanned once and a
    lost executor does not recompute the whole plan.  Meant for small,
    aggregated inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df, purpose: str):
    """``df`` written as Parquet to the shared folder, and read back.

    As ``materialize``, for large tables: columns are compressed, and later
    steps read only those they need.
    """
    path = fresh_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bytes(size: str) -> int:
    """A size as Spark's settings write it, such as ``64m`` or ``64MB``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def _changed(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Within it, the session has ``settings``; afterwards those that it had before."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, size: str) -> Iterator[None]:
    """Within it, Spark splits rebalanced data into tasks of about ``size``, or less if the session asks for less.

    For tasks that sort all they read: rows take many times the memory of their compressed copies.
    A stream keeps the settings that it was started with.
    """
    if _bytes(spark.conf.get(TASK_INPUT_KEY)) <= _bytes(size):
        yield
        return
    with _changed(spark, {TASK_INPUT_KEY: size}):
        yield


@contextmanager
def counts_from_footers(spark: SparkSession) -> Iterator[None]:
    """Within it, counts per partition of a Parquet table come from the files' footers, so no row is read.

    This holds for tables that are both opened and counted within it, and only filtered by partition.
    Spark does so only in its newer Parquet reader, which sessions leave out by default.
    """
    older = [name for name in spark.conf.get(V1_SOURCES_KEY).split(",") if name.strip().lower() != "parquet"]
    with _changed(spark, {V1_SOURCES_KEY: ",".join(older), FOOTER_COUNTS_KEY: "true"}):
        yield
