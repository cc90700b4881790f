from pyspark.sql import functions as F

import corpus_pipeline as corpus


def test_repeated_rows_and_rows_without_id(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("doc_id < 40")
    several = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    corpus.known_language(spark, several, "").write.parquet(f"{scratch}/docs")
    numbered = spark.read.parquet(f"{scratch}/docs")
    kept = [r.text for r in corpus.distinct_documents(spark, numbered, "").collect()]
    assert kept and len(kept) == len(set(kept))
    assert corpus.distinct_lines(spark, numbered, "").where("doc_id IS NULL AND n_chars > 200").count() == 0

    # Made-up question, held by a row without id.
    question = "how many pears are left in the bowl when two of them have been eaten"
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = spark.createDataFrame([(None, question, 0), (None, "other text", 1)], f"doc_id bigint, text string, {corpus.ROW} bigint")
    assert [r.text for r in corpus.without_benchmark(spark, rows, scratch).collect()] == ["other text"]


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id string, _gone string, row string, lines string"


def run_all(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "how many pears are left in the bowl when two of them have been eaten")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus.run(spark, folder).collect()
