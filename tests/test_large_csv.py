"""A large export file read by many tasks gives the records that one task would find."""

from __future__ import annotations

import random

import pytest

from reelstat.plans.ingest import analyse_csv_paths, catalog_csv_scan, catalog_of_files
from reelstat.plans.presets import CATALOG_COLUMNS
from reelstat.sources import catalog_csv
from reelstat.sources.files import read_documents


def test_lines_lead_to_the_same_records():
    """Made-up texts of quotes, commas and breaks, each split into lines and put together again."""
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choice('a,,""\n\n"é') for _ in range(rng.randrange(14))) + rng.choice(["x", "\r\n", "\n"])
        records, inside = [], False
        for line in text.removesuffix("\n").split("\n"):
            if inside:
                records[-1] += "\n" + line
            else:
                records.append(line)
            inside = catalog_csv.line_steps(line + "\n")[inside]
        want = list(catalog_csv.split_records(text))
        if inside and text.endswith("\n"):
            want[-1][-1] = want[-1][-1].removesuffix("\n")
        assert [catalog_csv.record_of_lines(r) for r in records] == want, repr(text)


@pytest.mark.parametrize("block", ["700", "1m"])
def test_files_in_blocks(spark, sf, tmp_path, block):
    stored = spark.read.parquet(f"{sf}/catalog_files.parquet").collect()
    header = "﻿" + ",".join(CATALOG_COLUMNS) + "\n"
    odd = '1,"two\nlines, and ""quotes""\n\n",,x\r\n\n"' + "long\n" * 900 + '",b\n3,"",c\n4,d"e"\n'
    texts = [r.content for r in stored] + [header + odd * 3, header, header + '"'.join(["a,", "b\n" * 500, "\n"]) * 4]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = catalog_csv.scan_catalog_paths(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    ids = {spark.range(1).selectExpr(f"xxhash64('file:{tmp_path}/{i}.csv')").first()[0]: i for i in range(len(texts))}
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    key = lambda r: (r[0], r[1])
    assert sorted(((ids[r[0]], *r[1:]) for r in found), key=key) == sorted((tuple(r) for r in catalog_csv.scan_catalog_files(files).collect()), key=key)
    assert catalog_csv_scan(spark, sf).count() == sum(ids[r[0]] < len(stored) for r in found)


def test_analyses_of_paths_read_files_in_blocks(spark, sf, tmp_path):
    """The catalog from files at paths equals the one from the same files stored as rows."""
    stored = spark.read.parquet(f"{sf}/catalog_files.parquet")
    for r in stored.collect():
        (tmp_path / f"{r.file_id}.csv").write_bytes(r.content.encode())
    got = analyse_csv_paths(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
    want = catalog_of_files(read_documents(spark, str(tmp_path / "*.csv")))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])
