"""The command-line runner finds every job and writes results."""

from __future__ import annotations

import pytest

from reelstat import cli


def test_registry_holds_the_jobs():
    jobs = cli.available_jobs()
    for name in ("genre_stats", "load_test_report", "kv_store_replay", "catalog_csv_ingest", "kv_stream_snapshot", "word_count"):
        assert name in jobs


def test_run_writes_parquet(spark, sf, tmp_path):
    out = str(tmp_path / "word_count")
    cli.run(spark, "word_count", sf, out)
    assert spark.read.parquet(out).count() == cli.available_jobs()["word_count"](spark, sf).count()


def test_unknown_job_is_reported(spark, sf):
    with pytest.raises(SystemExit):
        cli.run(spark, "no_such_job", sf)
