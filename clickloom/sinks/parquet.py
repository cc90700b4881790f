"""Parquet sink.

Rules:

* An empty result writes nothing, creates nothing and reports no path, in
  every save mode; so an overwrite whose query found no rows keeps the
  earlier output.
* The query runs once.  Its result is written to a staging folder beside the
  target, counted from the files' footers and moved into place.  A query that
  fails leaves the target as it was.
* ``overwrite`` replaces the whole dataset (static partition overwrite,
  whatever the session default), ``append`` adds files, ``ignore`` leaves an
  existing dataset alone, ``error`` raises if one exists.
* A target equal to, inside or containing a source path is rejected before
  anything is touched, unless the caller asks for ``in_place``.
* ``num_files`` fixes the number of data files of an unpartitioned write
  with one extra shuffle (``repartition``), keeping the upstream stages
  parallel; ``None`` leaves the layout to Spark.  With ``merge_parts`` a
  stored table is rewritten without that shuffle: each task reads its share
  of the source files.  Partitioned writes
  cluster rows by the partition columns with a ``rebalance`` hint, so AQE
  splits a hot value over several tasks and files.
* ``snapshot`` writes below ``<path>/<yyyyMMddHHmm>`` named for the run
  minute in UTC (calendar year), keeping earlier snapshots.

Paths can be on any file system that Spark writes to.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sinks import files

MODES = {"overwrite", "append", "ignore", "error", "errorifexists"}


@dataclass(frozen=True)
class WriteReport:
    """Outcome of a write: rows in the result, the path written (None when
    nothing was written) and whether files were written."""

    rows: int
    path: str | None
    written: bool


def snapshot_name(run_time: dt.datetime) -> str:
    """``yyyyMMddHHmm`` of ``run_time`` in UTC (naive times are taken as UTC)."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(dt.timezone.utc)
    return run_time.strftime("%Y%m%d%H%M")


def check_not_source(spark: SparkSession, target: str, sources: Iterable[str]) -> None:
    """Raise when ``target`` equals, contains or lies inside a source."""
    inside = lambda a, b: a == b or a.startswith(b + "/")
    path = files.absolute(spark, target).rstrip("/")
    for source in sources:
        other = files.absolute(spark, source).rstrip("/")
        if inside(path, other) or inside(other, path):
            raise ValueError(f"refusing to overwrite {target}: it overlaps source {source}")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    num_files: int | None = 1,
    snapshot: bool = False,
    run_time: dt.datetime | None = None,
    sources: Iterable[str] = (),
    max_records_per_file: int | None = None,
    in_place: bool = False,
    merge_parts: bool = False,
) -> WriteReport:
    """Write ``df`` as Parquet under ``path`` following the module rules.

    ``in_place`` allows an overwrite of what ``df`` reads: the whole new
    dataset is stored before the old one goes.  It also lets an empty result
    replace the old rows, as after a deletion that hits all of them.

    ``merge_parts`` is for a ``df`` that reads a table as it is."""
    mode = mode.lower()
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    spark = df.sparkSession
    target = path.rstrip("/")
    if snapshot:
        target = f"{target}/{snapshot_name(run_time or dt.datetime.now(dt.timezone.utc))}"
    if mode == "overwrite" and not in_place:
        check_not_source(spark, target, [*sources, *df.inputFiles()])
    taken = files.exists(spark, target)
    if taken and mode not in {"overwrite", "append"}:
        if mode == "ignore" or df.isEmpty():
            return WriteReport(0, None, False)
        raise FileExistsError(f"{target} exists")

    staged = f"{target.rpartition('/')[0]}/_staged-{uuid.uuid4().hex}"
    out = df
    if partition_by:
        out = df.hint("rebalance", *partition_by)
    elif num_files is not None:
        num_files = max(1, int(num_files))
        whole = merge_parts and _all_filled(df, num_files)
        out = df.coalesce(num_files) if whole else df.repartition(num_files)
    writer = out.write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged).count()
    if not rows and not (in_place and taken):
        files.remove_staged(spark, staged)
        return WriteReport(0, None, False)
    if not taken:
        files.move(spark, staged, target)
        return WriteReport(rows, target, True)
    if mode == "overwrite":
        # Spark's own overwrite takes the old files away.  Without partitions there is nothing else to write.
        nothing = spark.createDataFrame([], "part int, value int")
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(target)
    _move_into(spark, staged, target)
    files.remove_staged(spark, staged)
    return WriteReport(rows, target, True)


def _all_filled(df: DataFrame, least: int) -> bool:
    """Whether ``df`` has ``least`` partitions or more and rows in each, so that
    merging them leaves no file out.  Only row counts are read."""
    parts = df.rdd.getNumPartitions()
    return parts >= least and df.select(F.spark_partition_id().alias("part")).distinct().count() == parts


def _move_into(spark: SparkSession, staged: str, target: str) -> None:
    """Move data files, whose names no other write has, into ``target``."""
    held = files.children(spark, target)
    for name, is_folder in files.children(spark, staged).items():
        if name not in held:
            files.move(spark, f"{staged}/{name}", f"{target}/{name}")
        elif is_folder:
            _move_into(spark, f"{staged}/{name}", f"{target}/{name}")


def data_files(path: str) -> list[str]:
    """Parquet data files below a local ``path`` (for reports and tests)."""
    root = urlparse(path).path if path.startswith("file:") else path
    found = []
    for folder, _, names in os.walk(root):
        found += [os.path.join(folder, name) for name in names if name.endswith(".parquet")]
    return sorted(found)
