"""Runs each operator of this package over its whole input table.

Every function takes ``(spark, tables_dir)`` and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.llm import embedding_dedup, language_id, near_dedup, page_text, personal_data, quality, sharding, top_k, word_bpe
from reglink.sources.tables import read_table


def bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.token_digests(read_table(spark, tables_dir, "documents"), tokenizer)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document; one document of each is kept."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_hash")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id's checksum; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four folds of five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(_fold(5) != 0))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three folds of four."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(_fold(4) != 2)
    found = quality.score(docs, quality.train(docs.join(labels, "doc_id")))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.detect(docs, personal_data.train(docs))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; the number of shards is fixed, so none grows."""
    shards = sharding.shard_documents(read_table(spark, tables_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_dedup.embedding_links(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best rows by inner product for every hundredth embedding."""
    return top_k.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
