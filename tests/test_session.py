"""The shared working folder and lineage cuts."""

import contextlib
import io

from viewtide.session import CHECKPOINT_DIR_KEY, fresh_run_dir, materialize, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    folder = shared_dir(spark)
    # A session without the setting gets one registered, and keeps it.
    assert folder == spark.conf.get(CHECKPOINT_DIR_KEY)
    assert shared_dir(spark) == folder


def test_run_dirs_are_fresh(spark):
    a, b = fresh_run_dir(spark, "x"), fresh_run_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))


def test_materialize_cuts_the_lineage(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(10).write.parquet(path)
    saved = materialize(spark.read.parquet(path).selectExpr("id * 2 AS v"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        saved.explain()
    assert "FileScan" not in out.getvalue()
    assert sorted(r["v"] for r in saved.collect()) == list(range(0, 20, 2))
