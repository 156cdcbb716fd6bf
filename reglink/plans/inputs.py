"""Shared loading of the project's input tables for the composed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglink.runtime import spread
from reglink.sources.tables import read_table


def raw_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_entities")


def raw_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_companies")


def known_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "known_entity_types")


def wat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive records, spread over the cores: parsing them is the CPU-heavy step."""
    return spread(read_table(spark, tables_dir, "wat_records"))


def wat_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wat_paths")


def crawl_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_catalog")


def register_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_files")
