from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickloom.llm.web_archive import chunked, read_archive, unchunked, with_first_copies, write_archive

# Made up: a page that quotes the archive format, and one with broken bytes.
QUOTED = b"<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n"
PAGES = [
    (1, "http://a.example/", b"x" * 100),
    (2, "http://b.example/", b"x" * 100),
    (3, None, b"x" * 99),
    (4, "http://a.example/ b\r\nWARC/1.1", b"x" * 99),
    (5, "", b""),
    (6, "http://c.example/é", None),
    (7, "u", QUOTED * 9000),
    (8, "u", bytes(range(256)) * 300),
    (9, "u", bytes(range(256)) * 300),
    (9, "u", bytes(range(256)) * 300),
    (8, "u", b"another page of the same id" * 9),
    (None, "u", b"x" * 100),
    (10, "u", b"0\r\n\r\n" * 5000),
]
SCHEMA = "page_id bigint, uri string, payload binary"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip(spark, scratch, compression):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # records lie across the parts that tasks read
    try:
        write_archive(with_first_copies(pages), f"{scratch}/archive", compression=compression)
        rows = read_archive(spark, f"{scratch}/archive").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    payloads = {1: 1, 2: 1, 8: 8, 9: 8}
    want = []
    for page_id, _, payload in PAGES:
        payload = payload or b""
        first = payloads.get(page_id) if len(payload) >= 100 and not payload.startswith(b"another") else None
        revisit = first is not None and first != page_id
        want.append((page_id, "revisit" if revisit else "response", first if revisit else None, sha256(payload).hexdigest(), len(payload), None if revisit else payload))
    key = lambda r: (r[0] or 0, r[3])
    got = [(r.page_id, r.record_type, r.refers_to, r.digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_common_and_rare_payloads(spark):
    """A payload that most pages hold, and many that two pages hold."""
    many = spark.range(3000).select(F.col("id").alias("page_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("hot"), 99)).otherwise(F.repeat(F.concat(F.lit("p"), (F.col("id") / 6).cast("int")), 99)).cast("binary").alias("payload"))
    rows = {r.page_id: r.refers_to for r in with_first_copies(many).collect()}
    assert rows == {i: (None if i == 1 else 1) if i % 3 else (i - 3 if i % 6 else None) for i in range(3000)}


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_many_records(spark, scratch, compression):
    """Records of every length, so that their ends fall on all places of the
    buffers that files are read in."""
    texts = F.concat(F.repeat(F.lit("WARC/1.\r\n\r\n"), (F.col("id") % 97).cast("int")), F.col("id").cast("string"))
    pages = spark.range(0, 60_000, 1, 2).select(F.col("id").alias("page_id"), F.lit("u").alias("uri"), texts.cast("binary").alias("payload"), F.lit(None).alias("refers_to"))
    write_archive(pages, f"{scratch}/archive", compression=compression)
    assert read_archive(spark, f"{scratch}/archive").select("page_id", "payload").exceptAll(pages.select("page_id", "payload")).count() == 0
    assert read_archive(spark, f"{scratch}/archive").count() == 60_000


def test_no_pages(spark, scratch):
    write_archive(with_first_copies(spark.createDataFrame([], SCHEMA)), f"{scratch}/archive")
    assert read_archive(spark, f"{scratch}/archive").count() == 0


def test_lost_segment_raises(spark, scratch):
    page = spark.createDataFrame([(1, "u", b"y" * 50_000, None)], SCHEMA + ", refers_to bigint")
    write_archive(page, f"{scratch}/whole", compression="none")
    records = spark.read.option("lineSep", "WARC/1.1\r\n").text(f"{scratch}/whole")
    records.where(~F.contains("value", F.lit("WARC-Segment-Number: 2"))).write.option("lineSep", "WARC/1.1\r\n").text(f"{scratch}/part")
    with pytest.raises(Exception, match="segments"):
        read_archive(spark, f"{scratch}/part").collect()


def test_chunked_framing():
    for payload in (b"", b"a", b"b" * 4096, b"c" * 4097, QUOTED * 100):
        assert unchunked(chunked(payload)) == payload
        assert b"WARC/1.1" not in chunked(payload)
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")
