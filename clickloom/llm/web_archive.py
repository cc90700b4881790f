"""Web pages as WARC archives, and back.

A page is a ``response`` record whose HTTP message carries the payload in
chunked transfer framing.  A message longer than a segment goes on in
``continuation`` records, which can lie in any file of the archive.  A page
whose payload another page holds too can be a ``revisit`` record, which names
that page and has no payload.

Archives are written and read by Spark's text source, so they can be on any
file system that Spark reaches.  Every record begins with the version line;
reading splits there, so uncompressed files are read in parts and no task holds
a whole file.  That only fails for pages that quote the version line: the writer
puts a chunk boundary inside it, and the reader raises for an archive where a
record is not as long as it says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.session import run_dir

ship_with_tasks(__name__)

VERSION = b"WARC/1.1"
RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
# Records that one Arrow batch holds at most, in bytes of their content.
BATCH_BYTES = 8_000_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PARSED = "page_id bigint, record_type string, refers_to bigint, uri string, digest string, payload_bytes bigint, origin string, number int, total bigint, block binary"


def with_first_copies(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``pages`` (``page_id``, ``payload`` and more) with ``refers_to``: the
    smallest id of a page with an equal payload, NULL for that page itself.

    Payloads under ``min_bytes`` and pages without id are never matched.
    Payloads held by over a thousandth of all pages, so fewer than a thousand,
    are looked up in a broadcast table; others are joined by digest.  Only the
    pages that refer to another are stored and joined back, which leaves the
    payloads in place where these are few.
    """
    spark = pages.sparkSession
    links_dir = run_dir(spark, "page_copies")
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests = pages.where(F.octet_length("payload") >= min_bytes).where("page_id IS NOT NULL").select("page_id", digest).checkpoint()
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    common = F.broadcast(shared.where(F.col("n") > F.lit(digests.count() / 1000)).select("digest", F.col("refers_to").alias("common")))
    marked = digests.join(common, "digest", "left")
    rare = marked.where("common IS NULL").join(shared.select("digest", "refers_to"), "digest").select("page_id", "digest", "refers_to")
    links = marked.where("common IS NOT NULL").select("page_id", "digest", F.col("common").alias("refers_to")).union(rare)
    links.where("page_id != refers_to").distinct().write.parquet(links_dir)
    links = spark.read.schema(links.schema).parquet(links_dir)
    return pages.select("*", digest).join(links, ["page_id", "digest"], "left").drop("digest")


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, compression: str = "gzip") -> None:
    """Write ``pages`` (``page_id``, ``uri``, ``payload``, ``refers_to``) as WARC
    files below ``path``, which must not exist.

    ``refers_to`` is NULL, or the id of a page with the same payload; then only
    that page's copy is written.  A NULL payload counts as empty.  Rows with a
    repeated or NULL id are written like any other.
    """
    rows = pages.select(
        F.uuid().alias("record"), F.col("page_id").cast("bigint"), F.col("uri").cast("string"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"), F.col("refers_to").cast("bigint")
    ).withColumn("digest", F.sha2("payload", 256))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, size = [], 0
        for batch in batches:
            for row in zip(*(batch[name] for name in ("record", "page_id", "uri", "payload", "refers_to", "digest"))):
                for record in _records(*(value.as_py() for value in row), segment_bytes):
                    written.append(record)
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.record_batch([pa.array(written, pa.binary())], ["record"])
                        written, size = [], 0
        yield pa.record_batch([pa.array(written, pa.binary())], ["record"])

    rows.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", compression).text(path)


def _records(record: str, page_id: int | None, uri: str | None, payload: bytes, refers_to: int | None, digest: str, segment_bytes: int) -> Iterator[bytes]:
    """All WARC records of one page, without what separates them."""
    name = "<urn:uuid:%s>"
    uri = re.sub(r"\s+", "%20", uri or "").replace("WARC/1.1", "WARC/1%2E1")
    about = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}", "X-Payload-Length": len(payload), "X-Page-Id": "" if page_id is None else page_id}
    if refers_to is not None:
        about |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Page-Id": refers_to}
        yield _record("revisit", name % record, about, b"")
        return
    message = HTTP_HEAD + chunked(payload)
    if len(message) <= segment_bytes:
        yield _record("response", name % record, about, message)
        return
    last = (len(message) - 1) // segment_bytes
    for k in range(last + 1):
        segment = {"WARC-Segment-Number": k + 1}
        if k:
            segment["WARC-Segment-Origin-ID"] = name % record
        if k == last:
            segment["WARC-Segment-Total-Length"] = len(message)
        part = message[k * segment_bytes : (k + 1) * segment_bytes]
        yield _record("continuation" if k else "response", name % (f"{record}-{k}" if k else record), segment if k else about | segment, part)


def _record(kind: str, record_id: str, fields: dict, block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "Content-Type": "application/http; msgtype=response"} | fields | {"Content-Length": len(block)}
    return VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing.  A version line of the archive
    format inside it is split between two chunks."""
    cuts = {*range(0, len(payload), size), *(m.start() + 4 for m in re.finditer(re.escape(VERSION), payload)), len(payload)}
    bounds = sorted(cuts)
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(bounds, bounds[1:])) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
        if len(parts[-1]) != size or body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk is not as long as it says")


def _parse(record: bytes) -> tuple:
    """Columns of ``PARSED`` from the text between two version lines."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n"))
    length = int(fields["Content-Length"])
    if len(rest) != length + len(RECORD_END):
        raise ValueError(f"record {fields.get('WARC-Record-ID')} has {len(rest) - len(RECORD_END)} bytes, not {length}")
    whole = lambda name: int(fields[name]) if fields.get(name) else None
    number = whole("WARC-Segment-Number")
    return (
        whole("X-Page-Id"), fields["WARC-Type"], whole("X-Refers-To-Page-Id"), fields.get("WARC-Target-URI"),
        fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"), whole("X-Payload-Length"),
        fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), number, whole("WARC-Segment-Total-Length"), rest[:length],
    )


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; the last value is the long one."""
    held, size = [], 0
    make = lambda: pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*held) if held else [[]] * len(names), types)], names)
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or b"")
        if size > BATCH_BYTES:
            yield make()
            held, size = [], 0
    yield make()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the WARC files below ``path``: ``page_id``, ``uri``,
    ``record_type`` (``response`` or ``revisit``), ``refers_to``, ``digest`` and
    ``payload_bytes`` of the full payload, and ``payload`` (NULL for revisits).

    Segments are brought together by the record they go on from and put in
    order.  Missing segments, wrong lengths and payloads that differ from their
    digest raise.
    """
    lines = spark.read.option("lineSep", VERSION.decode() + "\r\n").text(path)
    head = F.substring_index(F.col("value"), RECORD_END, 1)
    names = [field.split()[0] for field in PARSED.split(", ")]
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    types = [kinds[field.split()[1]] for field in PARSED.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((_parse(value.as_py()) for batch in batches for value in batch[0]), names, types)

    def records(segmented: bool) -> DataFrame:
        some = lines.where(F.contains(head, F.lit("WARC-Segment-Number:")) == segmented).where("value != ''")
        return some.select(F.col("value").cast("binary")).mapInArrow(parse, PARSED)

    about = ["page_id", "uri", "record_type", "refers_to", "digest", "payload_bytes"]
    first = lambda column: F.max(F.when(F.col("number") == 1, F.col(column))).alias(column)
    joined = records(True).groupBy("origin").agg(
        *[first(column) for column in about],
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments"),
    )
    one = F.array(F.struct(F.lit(1).alias("number"), F.col("block")))
    whole = records(False).select(*about, F.octet_length("block").cast("bigint").alias("total"), one.alias("segments"))

    out = [*about, "payload"]
    out_types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((_decode(*(value.as_py() for value in row)) for batch in batches for row in zip(*batch.columns)), out, out_types)

    return joined.select(*about, "total", "segments").union(whole).mapInArrow(
        decode, "page_id bigint, uri string, record_type string, refers_to bigint, digest string, payload_bytes bigint, payload binary"
    )


def _decode(page_id, uri, record_type, refers_to, digest, payload_bytes, total, segments) -> tuple:
    if record_type == "revisit":
        return page_id, uri, record_type, refers_to, digest, payload_bytes, None
    message = b"".join(segment["block"] for segment in segments)
    if len(message) != total or [segment["number"] for segment in segments] != list(range(1, len(segments) + 1)):
        raise ValueError(f"page {page_id} has {len(message)} of {total} bytes in {len(segments)} segments")
    head, _, body = message.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    found = sha256(payload).hexdigest()
    if digest and found != digest:
        raise ValueError(f"the payload of page {page_id} does not have its digest")
    return page_id, uri, record_type, refers_to, found, len(payload), payload
