"""The corpus operators applied to the tables of a folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (content_sort, decontamination, language, licences, line_quality, mixture, near_duplicates,
                          personal_data, repeated_passages, toxicity, training_order)
from shoplens.llm.common import new_folder

#: Weights of the sources in order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: A vocabulary for several languages, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenised_in_training_order(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write documents as token shards to a new folder in the shared one; one row per sequence."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return training_order.write_in_training_order(docs, new_folder(spark, "training-order"), training_order.read_ranks(path))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in training order; where each sequence was written."""
    return tokenised_in_training_order(spark, _table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixture.mix_report(_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language.language_report(_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the largest doc_id of each stays."""
    return content_sort.exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the item."""
    items = decontamination.question_and_answer(_table(spark, folder, "benchmark"))
    return decontamination.find_leaks(_table(spark, folder, "documents"), items)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.licence_report(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 35 words that occur more than once."""
    return repeated_passages.removal_report(_table(spark, folder, "documents"), window=35)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    return line_quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
