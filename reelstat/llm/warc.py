"""A deterministic, sharded WARC writer for captured pages, and its reader.

Pages are range-sorted by id. The ranges follow from the pages alone: their number from the
payloads' size, their edges from ids that a fixed hash picks. Each page becomes one record,
compressed as a gzip member of its own; a file is closed when its compressed size reaches
``roll_bytes`` or its range ends. Headers and digests
are made anew from the payload, so the same pages give the same bytes whenever they are
written. Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
smallest id is a response and the others are revisits without a body.

Files go to a temporary folder first. Only when all are complete do they get their final
names, and the manifest, written last, marks the archive as whole.

Spark's text writer puts the members on any file system that Spark can write to: a gzip
member ends with the high byte of its length, which is zero (else an empty member follows),
and that zero byte is what the writer adds after each row.

Defined cases: a null payload is empty, a null URL is an empty target. Rows equal in id and
payload are alike: all responses or all revisits. Null ids are written and read as null.
"""

from __future__ import annotations

import gzip
import hashlib
import json
from bisect import bisect_right
from collections.abc import Callable, Iterator
from io import BytesIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import fresh_folder, write_once

EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORD = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
FILES_PER_RANGE = 100_000
RANGE_BYTES = 64 << 20
MOST_RANGES = 10_000
IDS_PER_RANGE = 50


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which states the payload's length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[6:6] = [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    """A gzip member, or two, without the final zero byte."""
    packed = gzip.compress(data, 6, mtime=0)
    return (packed if packed[-1] == 0 else packed + EMPTY_MEMBER)[:-1]


def _write_members(roll_bytes: int, date: str):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_range, number, size, place = None, 0, 0, 0
        revisit: tuple = ()
        for batch in batches:
            files, places, packed, held = [], [], [], 0
            for range_, page, digest, mark, url, html in zip(*[c for c in batch.columns], strict=True):
                if range_.as_py() != held_range:
                    held_range, size = range_.as_py(), 0
                    number = held_range * FILES_PER_RANGE
                page, digest = page.as_py(), digest.as_py()
                if mark.is_valid:  # stands just before the page that it belongs to
                    revisit = (page, digest, mark.as_py())
                    continue
                first = revisit[2] if revisit[:2] == (page, digest) else None
                data = _member(record(page, url.as_py(), (html.as_py() or "").encode(), first, date))
                if size and size + len(data) >= roll_bytes:
                    number, size = number + 1, 0
                size += len(data) + 1
                place += 1
                held += len(data)
                files.append(number)
                places.append(place)
                packed.append(data)
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(files, pa.int64()), pa.array(places, pa.int64()), pa.array(packed, pa.binary())], ["file", "place", "value"])
                    files, places, packed, held = [], [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.int64()), pa.array(places, pa.int64()), pa.array(packed, pa.binary())], ["file", "place", "value"])

    return members


def _ranges(small: DataFrame) -> Callable[[Column, Column], Column]:
    """Number of a page's range, from its id and digest; pages without an id are dealt by digest."""
    total, count = small.agg(F.sum("size"), F.count("id")).first()
    ranges = min(MOST_RANGES, (total or 0) // RANGE_BYTES + 1)
    share = min(1.0, ranges * IDS_PER_RANGE / max(1, count))
    picked = small.filter(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40))))
    ids = sorted(r.id for r in picked.select("id").distinct().collect()) if ranges > 1 else []
    edges = [ids[len(ids) * k // ranges] for k in range(1, ranges)] if ids else []

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(edges, v) for v in values], dtype="int32")

    known = place if edges else lambda _: F.lit(0)
    return lambda id_, digest: F.when(id_.isNull(), F.pmod(F.xxhash64(digest), F.lit(ranges)).cast("int")).otherwise(ranges + known(F.coalesce(id_, F.lit(edges[0]) if edges else id_)))


def write_archive(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", roll_bytes: int = 1 << 26, least_revisit: int = 100, date: str = "2000-01-01T00:00:00Z"
) -> list[str]:
    """Write ``pages`` as ``pages-*.warc.gz`` and ``manifest.json`` into the new ``folder``; returns the files' paths."""
    spark = pages.sparkSession
    body = F.coalesce(pages[html], F.lit("")).cast("binary")
    rows = pages.select(pages[key].alias("id"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"), pages[url].alias("url"), pages[html].alias("html"))
    small = write_once(rows.select("id", "digest", "size"), "page-digests")
    firsts = small.filter(F.col("size") >= least_revisit).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null")
    marks = small.join(firsts, "digest").filter(~F.col("id").eqNullSafe(F.col("first"))).select("id", "digest", F.col("first").cast("string").alias("mark")).distinct()

    # Marks are sorted in among the pages instead of being joined to them: pages move once.
    nothing = F.lit(None).cast("string")
    both = rows.select("id", "digest", nothing.alias("mark"), "url", "html").unionByName(marks.withColumn("url", nothing).withColumn("html", nothing))
    ranged = both.withColumn("range", _ranges(small)(F.col("id"), F.col("digest")))
    ordered = ranged.repartition("range").sortWithinPartitions("range", "id", "digest", F.col("mark").isNull(), "url")
    text = ordered.select("range", F.col("id").cast("string").alias("id"), "digest", "mark", "url", "html")
    packed = text.mapInArrow(_write_members(roll_bytes, date), "file long, place long, value binary")
    members = packed.sortWithinPartitions("file", "place").select("file", F.col("value").cast("string").alias("value"))
    pending = f"{folder}/_pending"
    members.write.partitionBy("file").option("lineSep", "\x00").text(pending)
    return _commit(spark, pending, folder)


def _commit(spark: SparkSession, pending: str, folder: str) -> list[str]:
    """Give complete files their final names and write the manifest; only names pass here."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    files = path(pending).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for group in files.listStatus(path(pending)):
        name = group.getPath().getName()
        if name.startswith("file="):
            found += [(int(name[5:]), part.getPath(), part.getLen()) for part in files.listStatus(group.getPath()) if part.getPath().getName().startswith("part-")]
    manifest = []
    for place, (_, source, size) in enumerate(sorted(found, key=lambda f: f[0])):
        name = f"pages-{place:08d}.warc.gz"
        if not files.rename(source, path(f"{folder}/{name}")):
            raise OSError(f"cannot name {folder}/{name}")
        manifest.append({"file": name, "bytes": size})
    out = files.create(path(f"{folder}/manifest.json"), False)
    out.write(bytearray(json.dumps({"files": manifest}, indent=1).encode()))
    out.close()
    return [f"{folder}/{m['file']}" for m in manifest]


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in a compressed WARC file."""
    with gzip.GzipFile(fileobj=BytesIO(data)) as stream:
        while stream.readline():
            fields = {}
            while (line := stream.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError("a record does not end where its length says")
            yield fields, block


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">") or None
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in parse_archive(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length: ")[2])
                stated = fields["warc-payload-digest"].removeprefix("sha256:")
                if fields["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != stated):
                    raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
                rows.append((page(fields["warc-record-id"]), size, stated, fields["warc-type"], page(fields.get("warc-refers-to", ""))))
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, payloads checked against their digests."""
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")
    return stored.mapInArrow(_read_records, RECORD)


def archive_and_read(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write the pages into the shared folder and read every record back."""
    spark = pages.sparkSession
    folder = fresh_folder(spark, "page-archive")
    kind = pages.schema[key].dataType
    if not write_archive(pages, folder, key, url, html):
        return spark.createDataFrame([], RECORD).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", key)
    found = read_archive(spark, folder)
    return found.select(F.col("id").cast(kind).alias(key), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
