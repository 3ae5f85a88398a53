"""Turn raw documents into token shards for training.

Documents in no known language go, one of each group of near duplicates stays, documents
that hold benchmark items go, the sources are mixed to target weights, and the result is
written as token ids in training order. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, language, mixture, near_duplicates, queries
from shoplens.llm.common import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or unlike all languages learned from the lang column.

    Without any lang to learn from, nothing can be told apart and all documents stay.
    """
    model = language.learn_languages(docs, F.lit(True))
    if model is None:
        return docs
    return language.predict_languages(docs, model).where("familiar").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles.

    Documents without a doc_id stay. Of rows that repeat a doc_id, one stays.
    """
    found = near_duplicates.near_duplicates(docs, shingle_words=5, percent=80).where(F.col("doc_id").isNotNull())
    marks = found.groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("NOT kept OR rows > 1")
    marks = written(marks, "marks")
    repeated = docs.join(marks.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(marks, "doc_id", "left_anti").select(*docs.columns).union(repeated.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.without_leaks(docs, items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; a part taken twice gives a second row."""
    return mixture.taken_texts(mixture.mix_sources(docs, queries.SOURCE_WEIGHTS))


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as token ids in training order; one row per sequence."""
    return queries.tokenised_in_training_order(spark, docs)


STAGES = [
    ("keep_known_languages", keep_known_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("write_token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
