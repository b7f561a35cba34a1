"""Stored intermediates: where they go, and that scoped ones are removed."""

from __future__ import annotations

import glob
import os

from racelake.plans import jobs
from racelake.plans.staging import shared_checkpoint_dir, stage, staged_for_block


def _stage_folders(spark) -> set[str]:
    root = shared_checkpoint_dir(spark).replace("file:", "")
    return set(glob.glob(os.path.join(root, "racelake-stage-*")))


def test_scoped_store_is_removed_and_others_stay(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    kept = stage(df, "kept")
    before = _stage_folders(spark)
    with staged_for_block(df, "scratch") as stored:
        during = _stage_folders(spark)
        assert len(during - before) == 1
        assert stored.count() == 100
    assert _stage_folders(spark) == before
    assert kept.count() == 100


def test_view_job_leaves_no_intermediates(spark, sf001):
    before = _stage_folders(spark)
    assert jobs.view_distance_top_countries(spark, sf001).count() > 0
    assert _stage_folders(spark) == before


def test_course_records_job_keeps_only_its_result(spark, sf001):
    before = _stage_folders(spark)
    records = jobs.event_course_records(spark, sf001)
    added = _stage_folders(spark) - before
    assert len(added) == 1
    assert os.path.isdir(os.path.join(added.pop(), "event_course_records"))
    assert records.count() > 0


def test_failed_cleanup_warns_and_keeps_the_result(spark, monkeypatch):
    import pytest

    from racelake.plans import staging

    def refuse(spark, folder):
        raise OSError("permission denied")

    monkeypatch.setattr(staging, "_remove_folder", refuse)
    df = spark.range(10)
    with pytest.warns(UserWarning, match="could not remove"):
        with staged_for_block(df, "scratch") as stored:
            kept = stage(stored, "kept")
    assert kept.count() == 10
