"""The business directory: one record per registered business from register, delivery and crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.functions.text import norm
from reglink.operators.dedupe import least_row_per_key
from reglink.operators.staging import valid_entities
from reglink.plans import inputs, models
from reglink.runtime import checkpointed, new_location
from reglink.schemas import ENTITY_TEXT_COLUMNS
from reglink.sinks.tables import publish
from reglink.sources.register_xml import abr_elements, parse_elements


def current_details(dated: DataFrame) -> DataFrame:
    """The latest row of each business in ``dated``, cleaned; of one date the least row, NULL being the oldest date."""
    by_date = least_row_per_key(dated, {"_abn": F.col("abn"), "date": F.col("ingested_at")}, ENTITY_TEXT_COLUMNS)
    latest = by_date.groupBy("_abn").agg(F.max(F.struct("date", *ENTITY_TEXT_COLUMNS)).alias("r")).select("r.*")
    return latest.select(
        "abn", F.trim("entity_name").alias("entity_name"), norm("entity_type").alias("entity_type"), "entity_status",
        "entity_postcode", F.trim("entity_state").alias("entity_state"), "entity_start_date")


def directory(dated: DataFrame, trading: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per business in ``dated``: details, names of ``trading(abn, name)`` and addresses of pages titled like it.

    Names and titles are made distinct before they meet, so repeated rows are not joined.
    """
    details = current_details(dated)
    trading_names = trading.groupBy("abn").agg(F.sort_array(F.collect_set("name")).alias("trading_names"))
    names = dated.select("abn", norm("entity_name").alias("name")).union(trading.select("abn", norm("name"))).distinct()
    titled = pages.select(F.col("company_name_normalized").alias("name"), F.col("url_normalized").alias("url")).distinct()
    urls = names.join(titled, "name").groupBy("abn").agg(F.sort_array(F.collect_set("url")).alias("urls"))
    none = F.array().cast("array<string>")
    return details.join(trading_names, "abn", "left").join(urls, "abn", "left").select(
        *details.columns, F.coalesce("trading_names", none).alias("trading_names"), F.coalesce("urls", none).alias("urls"))


def business_directory(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Publish the current details, trading names and web addresses of every registered business."""
    files = inputs.register_files(spark, tables_dir)
    times = files.select("archive", "member", F.col("modified_at").alias("ingested_at")).distinct()
    records = parse_elements(abr_elements(files), with_trading_names=True)
    delivered = checkpointed(records.join(times, ["archive", "member"]).select(*ENTITY_TEXT_COLUMNS, "ingested_at", "trading_names"))
    landed = inputs.raw_entities(spark, tables_dir).select(*ENTITY_TEXT_COLUMNS, "ingested_at")
    dated = valid_entities(landed.unionByName(delivered.drop("trading_names")), as_of)
    trading = delivered.select("abn", F.explode("trading_names").alias("name")).distinct()
    found = directory(dated, trading, models.staged_page_rows(spark, tables_dir, as_of))
    return publish(found, "business_directory", location or new_location(spark, "business_directory"))
