"""The models as named tables, each published by a run of its own.

The functions of ``models`` stay lazy, for use inside other jobs; these write the model,
give it its name in the catalog and return the rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.plans import models
from reglink.runtime import new_location
from reglink.sinks.tables import publish


def _published(model: DataFrame, name: str, location: str | None) -> DataFrame:
    return publish(model, name, location or new_location(model.sparkSession, name))


def stage_entities(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Publish the staged register."""
    return _published(models.staged_entities(spark, tables_dir, as_of), "stage_entities", location)


def stage_pages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Publish the staged web pages."""
    return _published(models.staged_pages(spark, tables_dir, as_of), "stage_pages", location)


def match_exact(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Publish the company dimension."""
    return _published(models.company_dimension(spark, tables_dir, as_of), "match_exact", location)


def match_fuzzy(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Publish the dimension of likely companies."""
    return _published(models.likely_company_dimension(spark, tables_dir, as_of), "match_fuzzy", location)


def presence_fact(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Publish the web-presence fact."""
    return _published(models.web_presence_fact(spark, tables_dir, as_of), "presence_fact", location)
