"""The whole run from raw files: register ZIPs and gzipped crawl archives to the presence fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.plans.ingest import DEFAULT_TOKEN, DEFAULT_YEAR, Load, listed_archives, load_entities, load_pages, publish_and_check
from reglink.runtime import checkpointed, new_location
from reglink.sources import files, register_xml


@dataclass
class RawFiles:
    """Where the deliveries lie: ZIP files or folders of them, the catalog text, and the folder that holds ``crawl-data/``."""

    register: list[str]
    catalog: str
    crawl_root: str


def load_register(spark: SparkSession, raw: RawFiles, location: str, mode: str = "append") -> Load:
    """Load every register record of the ZIPs' XML members, streamed member by member."""
    archives = [r.path for r in files.listed_files(spark, raw.register, "*.zip").collect()]  # names only
    members, parsed = files.zip_directory(spark, archives).agg(F.count(F.lit(1)), F.count_if(register_xml.is_parsed_member(F.col("member")))).first()
    records = register_xml.parse_elements(files.read_zip_abr_elements(spark, archives))
    return load_entities(records, location, mode, members_parsed=parsed, members_ignored=members - parsed)


def load_crawls(spark: SparkSession, raw: RawFiles, location: str, mode: str = "append", year: int = DEFAULT_YEAR, token: str = DEFAULT_TOKEN) -> Load:
    """Load the page rows of all archives that the year's manifests list; missing ones are counted and skipped."""
    root = f"{raw.crawl_root.rstrip('/')}/crawl-data"
    paths = files.read_manifests(spark, [f"{root}/*/wat.paths.gz"])
    listed = checkpointed(listed_archives(files.read_catalog(spark, [raw.catalog]), paths, year))
    present = files.listed_files(spark, [root], "*.gz").withColumn("wat_path", files.relative_path(F.col("path"), "crawl-data/"))
    arrived = checkpointed(present.join(listed, "wat_path", "left_semi"))
    n_listed, n_arrived = listed.count(), arrived.count()
    return load_pages(files.archive_records(arrived.select("path")), location, mode, token,
                      archives_listed=n_listed, archives_arrived=n_arrived, archives_missing=n_listed - n_arrived)


def presence_from_files(
    spark: SparkSession, raw: RawFiles, known_types: DataFrame, as_of: str = DEFAULT_AS_OF, year: int = DEFAULT_YEAR, token: str = DEFAULT_TOKEN,
    raw_entities_location: str | None = None, raw_pages_location: str | None = None, models_location: str | None = None, prefix: str = "",
) -> DataFrame:
    """Load all files into raw tables (new ones unless given), then stage, match, publish and check.

    Loading files twice changes no row of the result, as staging removes repeats.
    """
    entities = load_register(spark, raw, raw_entities_location or new_location(spark, "raw_entities"))
    pages = load_crawls(spark, raw, raw_pages_location or new_location(spark, "raw_pages"), year=year, token=token)
    return publish_and_check(spark, entities.location, pages.location, known_types, as_of, models_location, prefix)
