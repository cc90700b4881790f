import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from clickloom.sinks.parquet import data_files, snapshot_name, write_parquet

SCHEMA = "id bigint, region string, tier string"
A = [(1, "eu", "x"), (2, "eu", "y"), (3, "us", "x")]
B = [(4, "us", "y")]


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("id", "region", "tier").collect())


def test_one_file_by_default(spark, scratch):
    out = f"{scratch}/a"
    rep = write_parquet(spark.createDataFrame(A, SCHEMA), out)
    assert rep.rows == 3 and rep.written and rep.path == out
    assert len(data_files(out)) == 1


def test_num_files(spark, scratch):
    out = f"{scratch}/n"
    write_parquet(spark.range(1000).repartition(3), out, num_files=4)
    assert len(data_files(out)) == 4


def test_merged_parts_keep_source_files_whole(spark, scratch):
    source, out = f"{scratch}/many", f"{scratch}/few"
    spark.range(0, 1600, 1, 16).write.parquet(source)
    write_parquet(spark.read.parquet(source), out, num_files=2, merge_parts=True)
    assert len(data_files(out)) == 2
    found = spark.read.parquet(out).select("id", F.input_file_name().alias("file")).collect()
    assert sorted(r.id for r in found) == list(range(1600))
    assert len({(r.id // 100, r.file) for r in found}) == 16


def test_merged_parts_of_one_source_file_still_give_every_file(spark, scratch):
    source, out = f"{scratch}/one", f"{scratch}/eight"
    spark.range(0, 1600, 1, 1).write.parquet(source)
    write_parquet(spark.read.parquet(source), out, num_files=8, merge_parts=True)
    assert len(data_files(out)) == 8
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(1600))


def test_partitioned_nested_in_order(spark, scratch):
    out = f"{scratch}/p"
    write_parquet(spark.createDataFrame(A, SCHEMA), out, partition_by=("region", "tier"))
    leaves = sorted(os.path.relpath(os.path.dirname(f), out) for f in data_files(out))
    assert sorted(set(leaves)) == ["region=eu/tier=x", "region=eu/tier=y", "region=us/tier=x"]


def test_overwrite_removes_stale_partitions(spark, scratch):
    out = f"{scratch}/p2"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_parquet(spark.createDataFrame(A, SCHEMA), out, partition_by=("region",))
        write_parquet(spark.createDataFrame(B, SCHEMA), out, partition_by=("region",))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert not os.path.exists(f"{out}/region=eu")
    assert rows(spark, out) == [(4, "us", "y")]


@pytest.mark.parametrize(
    "mode, expected",
    [("overwrite", B), ("append", A + B), ("ignore", A)],
)
def test_save_modes(spark, scratch, mode, expected):
    out = f"{scratch}/m"
    write_parquet(spark.createDataFrame(A, SCHEMA), out)
    rep = write_parquet(spark.createDataFrame(B, SCHEMA), out, mode=mode)
    assert rows(spark, out) == sorted(expected)
    assert rep.written == (mode != "ignore")


def test_error_mode_keeps_data(spark, scratch):
    out = f"{scratch}/e"
    write_parquet(spark.createDataFrame(A, SCHEMA), out)
    with pytest.raises(Exception):
        write_parquet(spark.createDataFrame(B, SCHEMA), out, mode="error")
    assert rows(spark, out) == sorted(A)


@pytest.mark.parametrize("mode", ["overwrite", "append", "ignore", "error"])
def test_empty_result_writes_nothing(spark, scratch, mode):
    out = f"{scratch}/k4"
    write_parquet(spark.createDataFrame(A, SCHEMA), out)
    rep = write_parquet(spark.createDataFrame([], SCHEMA), out, mode=mode)
    assert (rep.rows, rep.path, rep.written) == (0, None, False)
    assert rows(spark, out) == sorted(A)
    fresh = f"{scratch}/none"
    write_parquet(spark.createDataFrame([], SCHEMA), fresh, mode=mode)
    assert not os.path.exists(fresh)


def test_overwrite_of_a_source_is_rejected(spark, scratch):
    src = f"{scratch}/src"
    write_parquet(spark.createDataFrame(A, SCHEMA), src)
    df = spark.read.parquet(src)
    for target in [src, f"{src}/inner", scratch]:
        with pytest.raises(ValueError):
            write_parquet(df, target, sources=[src])
    assert rows(spark, src) == sorted(A)


def test_overwrite_of_input_files_is_rejected_without_declared_sources(spark, scratch):
    src = f"{scratch}/src2"
    write_parquet(spark.createDataFrame(A, SCHEMA), src)
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(src), src)
    assert rows(spark, src) == sorted(A)


def test_snapshots_use_calendar_year_utc(spark, scratch):
    assert snapshot_name(dt.datetime(2024, 12, 30, 10, 15)) == "202412301015"
    assert snapshot_name(dt.datetime(2024, 12, 30, 11, 15, tzinfo=dt.timezone(dt.timedelta(hours=1)))) == "202412301015"
    base = f"{scratch}/snap"
    write_parquet(spark.createDataFrame(A, SCHEMA), base, snapshot=True, run_time=dt.datetime(2024, 12, 30, 10, 15))
    write_parquet(spark.createDataFrame(B, SCHEMA), base, snapshot=True, run_time=dt.datetime(2024, 12, 30, 10, 16))
    assert sorted(os.listdir(base)) == ["202412301015", "202412301016"]
    assert rows(spark, f"{base}/202412301015") == sorted(A)


# Made-up page views; keys chosen to collide ('a_b' + 'c' and 'a' + 'b_c').
COLLIDING = [
    ("a_b", "pageview", '{"pageUrl":"/x","pageIsFirstEntry":"c"}'),
    ("a", "pageview", '{"pageUrl":"/y","pageIsFirstEntry":"b_c"}'),
]
EVENTS = [
    ("u1", "pageview", '{"pageUrl":"/a","pageIsFirstEntry":true}'),
    ("u1", "pageview", '{"pageUrl":"/b","pageIsFirstEntry":true}'),
    ("u1", "pageview", '{"pageUrl":"/a","pageIsFirstEntry":false}'),
    ("u2", "pageview", '{"pageIsFirstEntry":true}'),
    (None, "pageview", '{"pageUrl":"/d","pageIsFirstEntry":false}'),
    ("u3", "pageview", "not json"),
    ("u4", "pageview", '{"pageUrl":"","pageIsFirstEntry":false}'),
]
EV_SCHEMA = "profile_id string, name string, properties string"


def store_rows(spark, store):
    return {r["store_key"]: dict(r["fields"]) for r in store.read(spark).collect()}


def test_query_runs_once_and_a_failed_one_loses_nothing(spark, scratch):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(i):
        runs.add(1)
        return i if i < 500 else 1 // 0

    out = f"{scratch}/once"
    for mode in ("overwrite", "overwrite", "append"):
        before = runs.value
        rep = write_parquet(spark.range(100).select(counted("id").alias("id")), out, mode=mode)
        assert (rep.rows, runs.value - before) == (100, 100)
    with pytest.raises(Exception, match="division"):
        write_parquet(spark.range(1000).select(counted("id").alias("id")), out)
    assert spark.read.parquet(out).count() == 200


def test_rows_deleted_in_place(spark, scratch):
    out = f"{scratch}/t"
    write_parquet(spark.createDataFrame(A, SCHEMA), out)
    write_parquet(spark.read.parquet(out).where("id <> 2"), out, in_place=True)
    assert rows(spark, out) == [A[0], A[2]]
    write_parquet(spark.read.parquet(out).where("id > 5"), out, in_place=True)
    assert rows(spark, out) == []
