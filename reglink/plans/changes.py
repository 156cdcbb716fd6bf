"""What changed: web presence from crawl to crawl, and the register with a new delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.functions.text import crawl_id_of_path, norm, parse_register_date
from reglink.operators.dedupe import least_row_per_key
from reglink.operators.staging import valid_entities, valid_pages
from reglink.plans import inputs, models
from reglink.plans.ingest import entity_load_rows
from reglink.schemas import ENTITY_TEXT_COLUMNS
from reglink.sources import warc

DELTA_FIELDS = ["entity_name", "entity_type", "entity_status", "entity_postcode", "entity_state", "entity_start_date"]


def presence_differences(present: DataFrame, crawls: DataFrame) -> DataFrame:
    """``crawl_id, abn, change`` where ``present(crawl_id, abn)`` differs from the crawl before.

    ``crawls(crawl_id)`` lists every crawl once, those without any business too. A
    business counts +1 at each crawl that has it and -1 at the next one, so a sum per
    crawl leaves +1 where it appears and -1 where it disappears; no crawl is joined with
    another.
    """
    # One row for each crawl, so this window is small.
    placed = F.broadcast(crawls.select("crawl_id", F.row_number().over(Window.orderBy("crawl_id")).alias("place")))
    at = present.distinct().join(placed, "crawl_id").select("abn", "place")
    steps = at.select("abn", F.explode(F.array(F.struct("place", F.lit(1).alias("step")), F.struct((F.col("place") + 1).alias("place"), F.lit(-1).alias("step")))).alias("s"))
    sums = steps.groupBy("abn", "s.place").agg(F.sum("s.step").alias("step")).where("step != 0")
    return sums.join(placed, "place").select("crawl_id", "abn", F.when(F.col("step") > 0, "gained").otherwise("lost").alias("change"))


def presence_changes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, year: int = 2025, token: str = ".au") -> DataFrame:
    """Businesses that appear on the web or disappear from it, for each crawl of the year."""
    records = inputs.wat_records(spark, tables_dir)
    of_year = crawl_id_of_path("wat_path").rlike(rf"^CC-MAIN-{int(year)}-[0-9]+\z")
    crawls = records.select("wat_path").where(of_year).select(crawl_id_of_path("wat_path").alias("crawl_id")).distinct()
    pages = valid_pages(warc.extract_pages(records.where(of_year), token))
    titles = pages.select(crawl_id_of_path("wat_path").alias("crawl_id"), norm("company_name").alias("name")).distinct()
    names = models.staged_entity_rows(spark, tables_dir, as_of).select("abn", norm("entity_name").alias("name")).distinct()
    return presence_differences(titles.join(names, "name").select("crawl_id", "abn"), crawls)


def compared(field: str) -> Column:
    """A register detail as it is compared: dates as dates, texts without case or padding, NULL as empty."""
    text = parse_register_date(F.trim(field)).cast("string") if field == "entity_start_date" else norm(field)
    return F.coalesce(text, F.lit(""))


def _field_values(rows: DataFrame, delivered: bool) -> DataFrame:
    """Long form: one row for each record and field, values as they are compared."""
    values = F.array(*(F.struct(F.lit(f).alias("field"), compared(f).alias("value")) for f in DELTA_FIELDS))
    return rows.select("abn", F.explode(values).alias("f"), F.lit(delivered).alias("delivered"))


def register_differences(delivery: DataFrame, record: DataFrame) -> DataFrame:
    """``abn, change, changed_fields`` for every business in ``delivery``.

    A field changed if the delivery has a value that no row on record has. Values of both
    sides are grouped together, repeated ones before they are shuffled.
    """
    values = _field_values(delivery, True).unionByName(_field_values(record, False)).groupBy("abn", "f").agg(
        F.bool_or("delivered").alias("delivered"), F.bool_or(~F.col("delivered")).alias("known"))
    new_value = F.col("delivered") & ~F.col("known") & (F.col("f.value") != "")
    found = values.groupBy("abn").agg(
        F.bool_or("delivered").alias("delivered"), F.bool_or("known").alias("known"),
        F.array_compact(F.array(*(F.when(F.bool_or(new_value & (F.col("f.field") == f)), f) for f in DELTA_FIELDS))).alias("fields"))
    change = F.when(~F.col("known"), "new").when(F.size("fields") > 0, "changed").otherwise("unchanged")
    return found.where("delivered").select("abn", change.alias("change"), F.when(F.col("known"), F.col("fields")).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def register_delta(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Businesses in a new register delivery that are new or arrive with new details."""
    delivery = entity_load_rows(inputs.register_files(spark, tables_dir))
    return register_differences(valid_entities(delivery, as_of), valid_entities(inputs.raw_entities(spark, tables_dir), as_of))


def versions(rows: DataFrame) -> DataFrame:
    """The versions of each business in ``rows``, valid register rows with the time of their load.

    Rows are first reduced to one for each business and load, so a window holds no more
    rows than there were loads. Rows without a load time form one load before all others.
    """
    states = least_row_per_key(rows, {"_abn": F.col("abn"), "valid_from": F.col("ingested_at")}, ENTITY_TEXT_COLUMNS)
    in_order = Window.partitionBy("_abn").orderBy(F.col("valid_from").asc_nulls_first())
    state = F.struct(*(compared(f).alias(f) for f in DELTA_FIELDS))
    changed = states.withColumn("state", state).withColumn("before", F.lag("state").over(in_order)).where("before IS NULL OR state != before")
    return changed.select(
        "abn", F.row_number().over(in_order).cast("long").alias("version"), *DELTA_FIELDS, "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"))


def register_history(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every version of each business's register details, with the loads between which it held."""
    return versions(valid_entities(inputs.raw_entities(spark, tables_dir), as_of))
