"""One query per text operator, over the tables of a folder.

Each takes ``(spark, tables_dir)``, reads whole ``<table>.parquet`` datasets
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.decontamination import benchmark_leaks
from clickloom.llm.filter_audit import audit, failure_counts, text_failures
from clickloom.llm.language import UNKNOWN, fit_languages, identify_languages
from clickloom.llm.labels import NothingToLearnFrom
from clickloom.llm.near_duplicates import near_duplicates
from clickloom.llm.nearest import nearest
from clickloom.llm.packing import encoded_pieces, pack
from clickloom.llm.quality import fit_quality, score_quality
from clickloom.llm.repeated_lines import repeated_lines
from clickloom.llm.secrets import find_secrets
from clickloom.llm.toxicity import fit_toxicity, score_toxicity
from clickloom.llm.web_archive import read_archive, with_first_copies, write_archive
from clickloom.session import run_dir


def _fold(parts: int):
    """Part of the rows that a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle-set size and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens, with a
    checksum of its token ids."""
    pieces = encoded_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them.  Without
    a known language among these, all are unknown."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    try:
        found = identify_languages(documents.select("doc_id", "text"), fit_languages(documents.where(_fold(5) != 0)))
    except NothingToLearnFrom:
        found = documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.
    Where these lack a class, all scores are 0."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_fold(3) != 1)
    prior = labels.agg(F.avg("toxic")).first()[0]
    try:
        scores = score_toxicity(documents, fit_toxicity(documents.where(_fold(3) != 1), labels.where("toxic = 1"), prior))
    except NothingToLearnFrom:
        scores = documents.select("doc_id", F.lit(0.0).alias("score"))
    return scores.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels.
    Where these lack a class, all scores are 1, so that no document is lost."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    try:
        scores = score_quality(documents, fit_quality(documents, labels.where(_fold(5) != 0)))
    except NothingToLearnFrom:
        scores = documents.select("doc_id", F.lit(1.0).alias("score"))
    return scores.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of the credentials in every document."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed("strong").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def leaked_benchmark_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions that documents hold, other values allowed."""
    return benchmark_leaks(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def lines_repeated_across_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, with that earlier line."""
    return repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, for each language."""
    counts = failure_counts(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/labels.parquet"),
        text_failures(F.col("_text")),
        part=F.coalesce("lang", F.lit("")),
    )
    return audit(counts, "ABCDE")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as a WARC archive gives it back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        "page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    path = run_dir(spark, "web_archive")
    write_archive(with_first_copies(pages), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
