"""The staged, dimension and fact models over the raw register and page tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.operators import matching, staging
from reglink.operators.similarity import DEFAULT_HOT_PAIRS, DEFAULT_LEVELS
from reglink.plans import inputs


def staged_entity_rows(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged register rows without ``auto_id`` (lazy; for downstream joins)."""
    rows = staging.staged_entity_rows(
        inputs.raw_entities(spark, tables_dir), inputs.known_types(spark, tables_dir), as_of
    )
    return staging.entity_output(rows)


def staged_page_rows(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged page rows without ``auto_id`` (lazy; for downstream joins)."""
    return staging.staged_page_rows(inputs.raw_pages(spark, tables_dir), as_of)


def staged_entities(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Validate, deduplicate, clean and number raw register rows (the staged entity table)."""
    return staging.stage_entities(
        inputs.raw_entities(spark, tables_dir), inputs.known_types(spark, tables_dir), as_of
    )


def staged_pages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Validate, deduplicate, clean and number raw page rows (the staged page table)."""
    return staging.stage_pages(inputs.raw_pages(spark, tables_dir), as_of)


def company_dimension(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every staged entity linked to every staged page with an equal normalised name."""
    return matching.match_exact(
        staged_entity_rows(spark, tables_dir, as_of), staged_page_rows(spark, tables_dir, as_of)
    )


def likely_company_dimension(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    max_distance: int = 2,
    levels=DEFAULT_LEVELS,
    hot_pairs: int = DEFAULT_HOT_PAIRS,
) -> DataFrame:
    """Every staged entity linked to every staged page within edit distance 2."""
    return matching.match_fuzzy(
        staged_entity_rows(spark, tables_dir, as_of),
        staged_page_rows(spark, tables_dir, as_of),
        max_distance, levels, hot_pairs,
    )


def web_presence_fact(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The web-presence fact: registered businesses with an exactly matching page, and where."""
    return matching.presence_fact(company_dimension(spark, tables_dir, as_of))


def registered_near_duplicates(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, max_distance: int = 2
) -> DataFrame:
    """Pairs of different ABNs whose staged names are within edit distance 2."""
    return matching.entity_near_duplicates(staged_entity_rows(spark, tables_dir, as_of), max_distance)
