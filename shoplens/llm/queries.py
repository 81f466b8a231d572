"""The operators of this package applied to the tables of a folder, each to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, exact_search, lexical_search, nearest, packing, passages, personal, quality, repeats, sharding, similar, urls, whitening

#: The vocabulary among the files of the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document."""
    return similar.similar_groups(_table(spark, folder, "documents"))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with earlier ones, also with small changes."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 24 shards of nearly equal bytes; equal texts stay together."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by given and by learned rules."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document."""
    return personal.personal_data_report(_table(spark, folder, "documents"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in training sequences of fixed length."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings that earlier documents have."""
    return repeats.repeats_report(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to token ids and decoded again."""
    return bpe.digest_round_trip(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it reads like its language."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of each embedding."""
    return whitening.whitening_report(_table(spark, folder, "embeddings"))


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return exact_search.top_scores(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
