from __future__ import annotations

import glob
import hashlib
import json

import pytest

from reelstat.llm import warc

SAME = "<p>made-up page</p>" * 20
ROWS = [
    (5, "http://a/ b\r\n", SAME, 1), (3, None, SAME, 2), (9, "http://c", SAME, 3), (9, "http://c", SAME, 3), (9, "http://d", "other " * 40, 4), (None, "http://n", SAME, 5),
    (1, "http://x", None, None), (2, "http://x", "", None), (4, "http://s", "short", 1), (6, "http://s", "short", 1), (7, "http://u", "é\r\n\r\n\x00" * 90_000, 1), (None, None, None, None),
]
SCHEMA = "page_id long, url string, html string, file int"


def test_round_trip(spark):
    first = {SAME: 3}
    want = []
    for page, _, html, _ in ROWS:
        data = (html or "").encode()
        refers = first.get(html)
        revisit = refers is not None and refers != page
        want.append((str(page), len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", str(refers if revisit else None)))
    pages = spark.createDataFrame(ROWS, SCHEMA)
    got = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to)) for r in warc.archive_and_read(pages).collect()]
    assert sorted(got) == sorted(want)
    assert warc.archive_and_read(pages.limit(0)).count() == 0


def test_files_roll_and_are_the_same_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://h/{i}", hashlib.sha512(b"%d" % i).hexdigest() * 9, 0) for i in range(300)], SCHEMA)
    for name, order in (("a", 3), ("b", 3)):
        warc.write_archive(pages.repartition(order), str(tmp_path / name), roll_bytes=4000)
    files = sorted(glob.glob(str(tmp_path / "a" / "*.warc.gz")))
    manifest = json.loads((tmp_path / "a" / "manifest.json").read_text())["files"]
    assert len(files) == len(manifest) > 8
    ids = []
    for path, entry in zip(files, manifest, strict=True):
        with open(path, "rb") as file:
            data = file.read()
        with open(path.replace("/a/", "/b/"), "rb") as file:
            assert file.read() == data
        assert len(data) == entry["bytes"] < 4000 + 600
        ids += [int(fields["warc-record-id"][10:-1]) for fields, _ in warc.parse_archive(data)]
    assert ids == sorted(ids) == list(range(300))


def test_members_always_end_in_the_zero_that_the_writer_adds():
    import gzip

    for data in (b"", b"x", b"y" * (1 << 24)):
        assert gzip.decompress(warc._member(data) + b"\0") == data


def test_damage_is_noticed():
    import gzip

    good = warc.record("1", "http://a", b"body", None, "2000-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(warc.parse_archive(gzip.compress(good.replace(b"body", b"bodies"))))


def test_ranges_do_not_depend_on_the_session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 1 << 18)
    pages = spark.range(60_000).selectExpr("if(id % 7 = 0, null, id * 31 % 60000) page_id", "concat('http://h/', id) url", "repeat(sha2(string(id div 2), 256), 2) html")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for name, parts in (("a", "3"), ("b", "11")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        files = warc.write_archive(pages.repartition(int(parts)), str(tmp_path / name), roll_bytes=200_000)
        found.append([open(f, "rb").read() for f in files])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) > 25
    assert warc.read_archive(spark, str(tmp_path / "a")).count() == 60_000
