"""Turns raw documents into a clean, tokenized training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on. Its
result is written as Parquet and read again by the next one, so a lost executor repeats
work of one stage only. The last stage returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.llm import decontamination, language_id, near_dedup, personal_data, word_bpe
from reglink.runtime import checkpointed, small_side
from reglink.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Rows sent to Python at once; an executor holds several such batches for each of its cores.
BATCH_ROWS = 2000


def documents_of(docs: DataFrame) -> DataFrame:
    """The columns of the documents; sets the session to send their texts to Python in small batches."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs.select(COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill in missing languages and drop documents whose language cannot be told: those without any letter."""
    docs = documents_of(docs)
    model = language_id.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``row`` of their own, since a doc_id may be null or repeated."""
    return checkpointed(documents_of(docs).withColumn("row", F.monotonically_increasing_id()))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of least doc_id of each group of near duplicates; null ids come last."""
    rows = with_row_keys(docs)
    groups = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("least")).select("least.row")
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    rows = with_row_keys(docs)
    found = decontamination.contamination(rows.select(F.col("row").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    hit = checkpointed(found.where("contaminated").select(F.col("doc_id").alias("row")))
    return rows.join(small_side(hit), "row", "left_anti").select(COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks."""
    docs = documents_of(docs)
    redacted = personal_data.redact(docs, personal_data.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return word_bpe.encode_documents(documents_of(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return docs
