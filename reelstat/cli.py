"""Run one job from the command line::

    spark-submit --py-files reelstat.zip reelstat/__main__.py genre_stats /data/tables --output /data/out/genre_stats
    python -m reelstat word_count /data/tables

The job's result is written as Parquet to ``--output`` (replacing earlier output) or, without
it, the first rows are printed. The session comes from the launcher's configuration.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import benchmarks, catalog, films, ingest, jobs, kv_store, load_tests, refresh, streams, text

JobFn = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, JobFn]:
    """Every public job of the plans modules that takes ``(spark, folder)`` and returns one
    DataFrame."""
    found: dict[str, JobFn] = {}
    for module in (catalog, films, jobs, ingest, benchmarks, load_tests, kv_store, refresh, streams, text):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def run(spark: SparkSession, job: str, folder: str, output: str | None = None, rows: int = 20) -> DataFrame:
    """Run ``job`` over the tables in ``folder``; write or show its result and return it."""
    registry = available_jobs()
    if job not in registry:
        raise SystemExit(f"unknown job {job!r}; available: {', '.join(sorted(registry))}")
    result = registry[job](spark, folder)
    if output:
        result.write.mode("overwrite").parquet(output)
    else:
        result.show(rows, truncate=False)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstat", description="Run one reelstat job over a folder of Parquet tables.")
    parser.add_argument("job", help="job name, for example genre_stats or load_test_report")
    parser.add_argument("folder", help="folder holding the tables (<name>.parquet)")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reelstat-{args.job}").getOrCreate()
    run(spark, args.job, args.folder, args.output, args.rows)
