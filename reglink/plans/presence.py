"""Reports over the staged models and the two dimensions: presence, gaps, ambiguity.

Every report is a grouped aggregation or a semi/anti join, so Spark combines partial
aggregates before each shuffle and no group is collected into one task unless the
output itself is a list (``abns``, ``names``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.functions.text import norm, parse_register_date, url_host
from reglink.plans import inputs
from reglink.plans.models import (
    company_dimension,
    likely_company_dimension,
    staged_entity_rows,
    staged_page_rows,
)


def _page_titles(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """Distinct normalised titles of the staged pages."""
    return staged_page_rows(spark, tables_dir, as_of).select(
        F.col("company_name_normalized").alias("_title")
    ).distinct()


def _entities_with_presence(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """Staged entities with ``has_presence``: some staged page has the same normalised name."""
    entities = staged_entity_rows(spark, tables_dir, as_of)
    titles = _page_titles(spark, tables_dir, as_of).withColumn("_hit", F.lit(True))
    joined = entities.join(titles, norm("entity_name") == F.col("_title"), "left")
    return joined.withColumn("has_presence", F.coalesce("_hit", F.lit(False))).drop("_title", "_hit")


def unmatched_entities(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged entities with no exactly matching web page (no found web presence)."""
    entities = staged_entity_rows(spark, tables_dir, as_of)
    titles = _page_titles(spark, tables_dir, as_of)
    missing = entities.join(titles, norm("entity_name") == F.col("_title"), "left_anti")
    return missing.select("abn", "entity_name", "entity_status", "entity_state")


def unmatched_pages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged pages whose title matches no registered entity exactly."""
    pages = staged_page_rows(spark, tables_dir, as_of)
    names = staged_entity_rows(spark, tables_dir, as_of).select(norm("entity_name").alias("_name")).distinct()
    missing = pages.join(names, F.col("company_name_normalized") == F.col("_name"), "left_anti")
    return missing.select("url", "company_name", "url_normalized", "company_name_normalized")


def _fuzzy_with_page_key(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    fuzzy = likely_company_dimension(spark, tables_dir, as_of)
    return fuzzy.withColumn("url_normalized", norm("url")).withColumn(
        "company_name_normalized", F.lower("company_name")
    )


def best_fuzzy_match(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For each page with a likely match, the closest entity (ties: abn, then name)."""
    fuzzy = _fuzzy_with_page_key(spark, tables_dir, as_of)
    best = fuzzy.groupBy("url_normalized", "company_name_normalized").agg(
        F.min(F.struct("name_distance", "abn", "entity_name")).alias("_best"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return best.select(
        "url_normalized",
        "company_name_normalized",
        F.col("_best.abn").alias("abn"),
        F.col("_best.entity_name").alias("entity_name"),
        F.col("_best.name_distance").alias("name_distance"),
        "candidates",
    )


def fuzzy_only_matches(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Likely matches the exact join misses: pairs at edit distance 1 or 2."""
    fuzzy = likely_company_dimension(spark, tables_dir, as_of)
    return fuzzy.where(F.col("name_distance") > 0).select(
        "abn", "entity_name", "url", "company_name", "name_distance"
    )


def match_distance_histogram(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Likely-match pairs, distinct entities and distinct pages at each edit distance."""
    fuzzy = _fuzzy_with_page_key(spark, tables_dir, as_of)
    return fuzzy.groupBy("name_distance").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("abn", "entity_name").alias("entities"),
        F.count_distinct("url_normalized", "company_name_normalized").alias("pages"),
    )


def fuzzy_ambiguity(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pages whose title is a likely match for two or more different ABNs."""
    fuzzy = _fuzzy_with_page_key(spark, tables_dir, as_of)
    grouped = fuzzy.groupBy("url_normalized", "company_name_normalized").agg(
        F.count_distinct("abn").alias("abn_count"),
        F.min("name_distance").alias("min_distance"),
    )
    return grouped.where(F.col("abn_count") >= 2)


def name_collision_groups(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Normalised names registered under two or more ABNs."""
    entities = staged_entity_rows(spark, tables_dir, as_of)
    grouped = entities.groupBy(F.lower("entity_name").alias("name_normalized")).agg(
        F.count_distinct("abn").alias("abn_count"),
        F.array_sort(F.collect_set("abn")).alias("abns"),
    )
    return grouped.where(F.col("abn_count") >= 2)


def _presence_by(spark: SparkSession, tables_dir: str, as_of: str, key) -> DataFrame:
    flagged = _entities_with_presence(spark, tables_dir, as_of)
    grouped = flagged.groupBy(key).agg(
        F.count_distinct("abn").alias("entities"),
        F.count_distinct(F.when(F.col("has_presence"), F.col("abn"))).alias("with_presence"),
    )
    return grouped.withColumn("share", (F.col("with_presence") / F.col("entities")).cast("double"))


def presence_by_state(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per state: registered businesses, those with an exact web match, and the share."""
    return _presence_by(spark, tables_dir, as_of, F.col("entity_state"))


def presence_by_postcode(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per postcode: registered businesses, those with an exact web match, and the share."""
    return _presence_by(spark, tables_dir, as_of, F.col("entity_postcode"))


def presence_by_entity_type(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per entity type: registered businesses, those with an exact web match, and the share."""
    return _presence_by(spark, tables_dir, as_of, F.col("entity_type"))


def presence_by_start_year(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per year the current status began: businesses, those with web presence, and the share."""
    return _presence_by(
        spark, tables_dir, as_of,
        F.year(parse_register_date("entity_start_date")).cast("int").alias("start_year"),
    )


def entity_url_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per entity with a web presence: distinct matched URLs and hosts."""
    exact = company_dimension(spark, tables_dir, as_of)
    return exact.groupBy("abn", "entity_name").agg(
        F.count_distinct(norm("url")).alias("urls"),
        F.count_distinct(F.lower(url_host("url"))).alias("hosts"),
    )


def cancelled_with_presence(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cancelled registrations that still have exactly matching web pages."""
    exact = company_dimension(spark, tables_dir, as_of).where(F.col("entity_status") == "CAN")
    return exact.groupBy("abn", "entity_name", "entity_start_date").agg(
        F.count_distinct(norm("url")).alias("urls")
    )


def multi_entity_hosts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hosts whose pages match two or more different ABNs exactly (directories, groups)."""
    exact = company_dimension(spark, tables_dir, as_of)
    grouped = exact.groupBy(F.lower(url_host("url")).alias("host")).agg(
        F.count_distinct("abn").alias("abn_count"),
        F.count_distinct(norm("url")).alias("urls"),
    )
    return grouped.where(F.col("abn_count") >= 2)


def host_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per host: staged pages, distinct titles, and pages matching an entity exactly."""
    pages = staged_page_rows(spark, tables_dir, as_of)
    names = staged_entity_rows(spark, tables_dir, as_of).select(
        norm("entity_name").alias("_name")
    ).distinct().withColumn("_hit", F.lit(True))
    flagged = pages.join(names, F.col("company_name_normalized") == F.col("_name"), "left")
    return flagged.groupBy(F.lower(url_host("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("company_name_normalized").alias("titles"),
        F.count_if(F.coalesce("_hit", F.lit(False))).alias("matched_pages"),
    )


def shared_titles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, min_hosts: int = 5) -> DataFrame:
    """Titles found on at least ``min_hosts`` distinct hosts (generic or directory titles)."""
    pages = staged_page_rows(spark, tables_dir, as_of)
    grouped = pages.groupBy("company_name_normalized").agg(
        F.count_distinct(F.lower(url_host("url"))).alias("hosts"),
        F.count(F.lit(1)).alias("pages"),
    )
    return grouped.where(F.col("hosts") >= min_hosts)


def token_outside_host(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, token: str = ".au") -> DataFrame:
    """Staged pages admitted only because the token appears outside a country-code host."""
    pages = staged_page_rows(spark, tables_dir, as_of)
    host = F.lower(F.regexp_replace(url_host("url"), r":[^:]*\z", ""))
    return pages.select("url", "company_name", host.alias("host")).where(~F.col("host").endswith(token))


def abn_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABNs recorded under several different names across raw loads."""
    raw = inputs.raw_entities(spark, tables_dir).where(F.col("abn").isNotNull())
    name = norm("entity_name")
    named = raw.select("abn", F.when(name != "", name).alias("_name"))
    grouped = named.groupBy("abn").agg(
        F.count_distinct("_name").alias("name_count"),
        F.array_sort(F.collect_set("_name")).alias("names"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where(F.col("name_count") >= 2)


def abn_name_conflicts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ABNs that keep more than one staged name (each fails the unique-ABN check)."""
    entities = staged_entity_rows(spark, tables_dir, as_of)
    grouped = entities.groupBy("abn").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("entity_name")).alias("names"),
    )
    return grouped.where(F.col("name_count") >= 2).select("abn", "name_count", "names")


def entities_needing_verification(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged entities whose type is outside the known vocabulary, for manual review."""
    entities = staged_entity_rows(spark, tables_dir, as_of)
    return entities.where("needs_verification").select("abn", "entity_name", "entity_type")


def approx_title_heavy_hitters(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, share: float = 0.01) -> DataFrame:
    """Titles covering at least ``share`` of staged pages, with their page counts.

    Counts come from one partially aggregated group-by, so they are exact; the page
    total is a scalar subquery, not a join.
    """
    pages = staged_page_rows(spark, tables_dir, as_of)
    total = pages.select(F.count(F.lit(1))).scalar()
    counts = pages.groupBy("company_name_normalized").agg(F.count(F.lit(1)).alias("pages"))
    return counts.where(F.col("pages") >= total * F.lit(share))


def approx_distinct_names_by_state(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, rsd: float = 0.01) -> DataFrame:
    """Per state: an estimate of distinct normalised names (HyperLogLog++) and exact rows."""
    entities = staged_entity_rows(spark, tables_dir, as_of)
    return entities.groupBy("entity_state").agg(
        F.approx_count_distinct(F.lower("entity_name"), rsd).alias("distinct_names"),
        F.count(F.lit(1)).alias("entities"),
    )


# Separators that split decorated page titles ("Name - Reviews & Contact | Site"),
# and the greeting some sites put before their name.
TITLE_SEPARATORS = r" \| | - | – | — "
TITLE_GREETING = r"^welcome to "


def title_segment_matches(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pages the exact join misses whose decorated title holds a registered name as a segment.

    The normalised title of each unmatched staged page is split on `` | ``, `` - ``,
    `` – `` and `` — `` after dropping a leading ``welcome to``; every distinct
    non-empty segment is joined to the staged entities' normalised names.
    """
    pages = staged_page_rows(spark, tables_dir, as_of)
    entities = staged_entity_rows(spark, tables_dir, as_of).select(
        "abn", "entity_name", norm("entity_name").alias("_name")
    )
    names = entities.select("_name").distinct()
    unmatched = pages.join(names, F.col("company_name_normalized") == F.col("_name"), "left_anti")
    title = F.regexp_replace("company_name_normalized", TITLE_GREETING, "")
    segments = unmatched.select(
        "url", "company_name",
        F.explode(F.array_distinct(F.split(title, TITLE_SEPARATORS))).alias("_segment"),
    ).select("url", "company_name", F.trim("_segment").alias("segment")).where(F.col("segment") != "").distinct()
    matched = segments.join(entities, F.col("segment") == F.col("_name"))
    return matched.select("url", "company_name", "segment", "abn", "entity_name")
