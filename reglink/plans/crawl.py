"""Jobs over the crawl inputs: catalog, manifests and WAT archive records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.functions.text import url_host
from reglink.plans import inputs
from reglink.sinks.tables import write_table
from reglink.sources import crawl_catalog, warc


def crawl_ids(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Crawl ids of one year found in the catalog text, distinct and ascending."""
    return crawl_catalog.crawl_ids(inputs.crawl_catalog(spark, tables_dir), year).orderBy("crawl_id")


def expand_manifests(
    spark: SparkSession, tables_dir: str, year: int = 2025, base_url: str = crawl_catalog.DEFAULT_BASE_URL
) -> DataFrame:
    """Archive URLs listed in the manifest of each crawl of the year."""
    return crawl_catalog.expand_manifests(
        inputs.crawl_catalog(spark, tables_dir), inputs.wat_paths(spark, tables_dir), year, base_url
    )


def scan_wat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive record split into WARC header fields and payload."""
    return warc.scan_wat(inputs.wat_records(spark, tables_dir))


def extract_pages(spark: SparkSession, tables_dir: str, token: str = ".au") -> DataFrame:
    """url, title and first description/industry meta of metadata records carrying ``token``."""
    return warc.extract_pages(inputs.wat_records(spark, tables_dir), token)


def bad_wat_records(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Quarantine metadata records whose JSON payload does not parse."""
    return write_table(warc.bad_records(inputs.wat_records(spark, tables_dir)), "bad_wat_records", location)


def captures_per_day(spark: SparkSession, tables_dir: str, token: str = ".au") -> DataFrame:
    """Metadata records per crawl and capture day, and those whose target carries ``token``."""
    frames = warc.scan_wat(inputs.wat_records(spark, tables_dir)).where(F.col("warc_type") == "metadata")
    return frames.groupBy(
        F.regexp_extract("wat_path", r"crawl-data/([^/]+)", 1).alias("crawl_id"),
        F.to_date("warc_date").alias("capture_date"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(F.col("target_uri").contains(token), F.lit(False))).alias("token_records"),
    )


def archive_counts(records: DataFrame, token: str = ".au") -> DataFrame:
    """Per archive: records, metadata records, unparsable metadata and page rows."""
    classified = warc.classify_records(records, token)
    return classified.groupBy("wat_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_metadata").alias("metadata_records"),
        F.count_if("is_bad").alias("bad_records"),
        F.count_if("is_page").alias("page_rows"),
    )


def crawl_ingest_counts(spark: SparkSession, tables_dir: str, year: int = 2025, token: str = ".au") -> DataFrame:
    """Per listed archive of the year's crawls: arrival and record, error and page counts."""
    lines = crawl_catalog.manifest_lines(
        inputs.crawl_catalog(spark, tables_dir), inputs.wat_paths(spark, tables_dir), year
    )
    counts = archive_counts(inputs.wat_records(spark, tables_dir), token)
    joined = lines.join(counts, lines["line"] == counts["wat_path"], "left")
    return joined.select(
        "crawl_id",
        F.col("line").alias("wat_path"),
        F.col("records").isNotNull().alias("arrived"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("records", "metadata_records", "bad_records", "page_rows")],
    )


def approx_distinct_hosts(spark: SparkSession, tables_dir: str, token: str = ".au", rsd: float = 0.01) -> DataFrame:
    """Per crawl: a HyperLogLog++ estimate of distinct hosts among page rows, and exact rows."""
    pages = warc.extract_pages(inputs.wat_records(spark, tables_dir), token)
    return pages.groupBy(F.regexp_extract("wat_path", r"crawl-data/([^/]+)", 1).alias("crawl_id")).agg(
        F.approx_count_distinct(F.lower(url_host("url")), rsd).alias("distinct_hosts"),
        F.count(F.lit(1)).alias("rows"),
    )


STALE_AFTER_DAYS = 10


def crawl_week_start(crawl_id) -> F.Column:
    """Monday of the ISO week named by a crawl id ``CC-MAIN-<year>-<week>``."""
    year = F.regexp_extract(crawl_id, r"CC-MAIN-([0-9]{4})-", 1).try_cast("int")
    week = F.regexp_extract(crawl_id, r"CC-MAIN-[0-9]{4}-([0-9]+)", 1).try_cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week_one = F.date_sub(jan4, F.weekday(jan4))
    return F.date_add(week_one, (week - 1) * 7)


def stale_captures(spark: SparkSession, tables_dir: str, max_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Metadata records captured more than ``max_days`` days before their crawl's week.

    A crawl id names an ISO week; a capture from well before it is stale content in a
    fresh crawl. One row per such record, repeats included.
    """
    frames = warc.scan_wat(inputs.wat_records(spark, tables_dir)).where(F.col("warc_type") == "metadata")
    crawl_id = F.regexp_extract("wat_path", r"crawl-data/([^/]+)", 1)
    dated = frames.select(
        "wat_path", "record_no", crawl_id.alias("crawl_id"), "target_uri",
        F.to_date("warc_date").alias("capture_date"),
    ).withColumn("days_before", F.datediff(crawl_week_start(F.col("crawl_id")), F.col("capture_date")))
    return dated.where(F.col("days_before") > max_days)
