"""Preparation of a document table for training.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the
stage before it kept.  ``run`` writes each result to the shared folder and
reads it again for the next stage.

The first stage numbers the rows in ``ROW``.  The others tell documents apart
by that number, as a ``doc_id`` can repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.decontamination import benchmark_leaks
from clickloom.llm.language import UNKNOWN, fit_languages, identify_languages
from clickloom.llm.labels import NothingToLearnFrom
from clickloom.llm.near_duplicates import near_duplicates
from clickloom.llm.packing import encoded_pieces, pack
from clickloom.llm.repeated_lines import without_repeated_lines
from clickloom.session import run_dir

ROW = "_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """Row numbers, in place of ids, and texts."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language; texts without letters go.  Where no
    document says its language there is no model, and only letters count."""
    try:
        kept = identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    except NothingToLearnFrom:
        kept = docs.where(docs["text"].rlike(r"\p{L}"))
    return kept.select(*docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    numbered = docs.select(F.col(ROW).alias("doc_id"), "text", F.struct("*").alias("row"))
    kept = without_repeated_lines(numbered)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*[changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the least id."""
    groups = near_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order)[ROW].alias(ROW))
    return docs.join(first, ROW, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = benchmark_leaks(_by_row(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and their place in training sequences."""
    return pack(encoded_pieces(docs))


STAGES = [
    ("language", known_language),
    ("repeated lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
