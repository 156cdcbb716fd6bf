"""Jobs over the register's bulk XML members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglink.plans import inputs
from reglink.sources import register_xml


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ABR record of the XML members as eight text fields, with member and position."""
    return register_xml.extract_entities(inputs.register_files(spark, tables_dir))


def register_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: parsed or not, ABR records, and records without an ABN."""
    return register_xml.member_counts(inputs.register_files(spark, tables_dir))
