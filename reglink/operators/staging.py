"""Staging: validate, deduplicate, clean and number the raw register and page rows.

Validation runs before deduplication, since the order decides the survivor. The
``*_rows`` functions return the staged rows without ``auto_id``; they stay lazy, so
downstream joins prune columns and never pay for the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.functions.rules import (
    DEFAULT_AS_OF,
    all_true,
    entity_flag_columns,
    page_flag_columns,
)
from reglink.functions.text import norm, timestamp_literal
from reglink.operators.dedupe import least_row_per_key
from reglink.operators.dense_ids import with_dense_ids
from reglink.runtime import small_side
from reglink.schemas import ENTITY_TEXT_COLUMNS, PAGE_TEXT_COLUMNS

STAGED_ENTITY_COLUMNS = [
    "abn", "entity_name", "entity_type", "entity_status", "entity_address",
    "entity_postcode", "entity_state", "entity_start_date", "ingested_at",
    "needs_verification",
]
STAGED_PAGE_COLUMNS = [
    "url", "company_name", "industry", "ingested_at", "url_normalized",
    "company_name_normalized",
]


def known_type_keys(known_types: DataFrame, fold_vocabulary: bool = True) -> DataFrame:
    """Vocabulary of entity types, one row per label, size-checked for broadcast.

    Types are compared lower-cased; with ``fold_vocabulary=False`` the labels keep
    their capitals, so no lower-cased type matches and every non-NULL type is flagged.
    """
    label = norm("type_label") if fold_vocabulary else F.trim("type_label")
    vocab = known_types.select(label.alias("_type_key")).where(
        F.col("_type_key").isNotNull()
    ).distinct()
    return small_side(vocab)


def with_type_check(
    df: DataFrame, known_types: DataFrame, type_col: str = "entity_type", fold_vocabulary: bool = True
) -> DataFrame:
    """Add ``is_known_entity_type``: NULL for a NULL type, else vocabulary membership."""
    vocab = known_type_keys(known_types, fold_vocabulary)
    joined = df.join(vocab, norm(type_col) == F.col("_type_key"), "left")
    return joined.withColumn(
        "is_known_entity_type",
        F.when(F.col(type_col).isNull(), F.lit(None).cast("boolean")).otherwise(
            F.col("_type_key").isNotNull()
        ),
    ).drop("_type_key")


def valid_entities(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw register rows passing the five staging rules."""
    return raw.where(all_true(entity_flag_columns(as_of).values()))


def staged_entity_rows(
    raw: DataFrame, known_types: DataFrame, as_of: str = DEFAULT_AS_OF, fold_vocabulary: bool = True
) -> DataFrame:
    """Staged register rows without ``auto_id``, one per (abn, normalised name)."""
    kept = least_row_per_key(
        valid_entities(raw, as_of),
        {"_k_abn": F.col("abn"), "_k_name": norm("entity_name")},
        ENTITY_TEXT_COLUMNS,
    )
    checked = with_type_check(kept, known_types, fold_vocabulary=fold_vocabulary)
    return checked.select(
        "_k_abn",
        "_k_name",
        F.col("abn"),
        F.trim("entity_name").alias("entity_name"),
        norm("entity_type").alias("entity_type"),
        F.col("entity_status"),
        F.trim("entity_address").alias("entity_address"),
        F.col("entity_postcode"),
        F.trim("entity_state").alias("entity_state"),
        F.col("entity_start_date"),
        timestamp_literal(as_of).alias("ingested_at"),
        F.coalesce(~F.col("is_known_entity_type"), F.lit(False)).alias("needs_verification"),
    )


def stage_entities(
    raw: DataFrame, known_types: DataFrame, as_of: str = DEFAULT_AS_OF, fold_vocabulary: bool = True
) -> DataFrame:
    """The staged entity table, numbered 1..N by (abn, normalised name)."""
    rows = staged_entity_rows(raw, known_types, as_of, fold_vocabulary)
    numbered = with_dense_ids(rows, ["_k_abn", "_k_name"])
    return numbered.select("auto_id", *STAGED_ENTITY_COLUMNS)


def valid_pages(raw: DataFrame) -> DataFrame:
    """Raw page rows passing the five staging rules."""
    return raw.where(all_true(page_flag_columns().values()))


def staged_page_rows(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged page rows without ``auto_id``, one per (normalised url, normalised title)."""
    kept = least_row_per_key(
        valid_pages(raw),
        {"url_normalized": norm("url"), "company_name_normalized": norm("company_name")},
        PAGE_TEXT_COLUMNS,
    )
    return kept.select(
        F.col("url"),
        F.trim("company_name").alias("company_name"),
        F.trim("industry").alias("industry"),
        timestamp_literal(as_of).alias("ingested_at"),
        "url_normalized",
        "company_name_normalized",
    )


def stage_pages(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The staged page table, numbered 1..N by (url_normalized, company_name_normalized)."""
    rows = staged_page_rows(raw, as_of)
    numbered = with_dense_ids(rows, ["url_normalized", "company_name_normalized"])
    return numbered.select("auto_id", *STAGED_PAGE_COLUMNS)


def entity_output(rows: DataFrame) -> DataFrame:
    """Drop the internal key columns of ``staged_entity_rows``."""
    return rows.select(*STAGED_ENTITY_COLUMNS)
