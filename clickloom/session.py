"""Session helpers: the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it.  On a
    cluster the caller must set it (HDFS, an object store or a shared
    mount).  Only a ``local`` master, where driver and executors share one
    machine, gets a fresh temporary folder when it is unset.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf and sc.master.startswith("local"):
            conf = tempfile.mkdtemp(prefix="clickloom-")
        if not conf:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        sc.setCheckpointDir(conf)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared folder, unique to one run."""
    return f"{shared_dir(spark)}/clickloom/{label}-{uuid.uuid4().hex[:12]}"



def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that whatever
    uses it more than once computes it only once."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
