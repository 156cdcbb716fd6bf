"""The streaming jobs. Each runs until the input available now is processed.

Pass the same ``location`` again to resume after a stop; a restart with no new input
adds nothing. ``max_files_per_trigger`` splits a large backlog into micro-batches of
that many files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reglink.functions.rules import DEFAULT_AS_OF
from reglink.functions.text import norm
from reglink.operators import staging
from reglink.operators.dedupe import least_row_per_key
from reglink.plans import inputs
from reglink.plans.crawl import archive_counts
from reglink.runtime import new_location
from reglink.schemas import EXTRACTED_ENTITIES, EXTRACTED_PAGES, PAGE_TEXT_COLUMNS
from reglink.sources import register_xml, warc
from reglink.sources.tables import numbered_folders, read_table_stream

BATCH_COLUMN = "batch_id"
SNAPSHOT = "upto"


@dataclass
class StreamPaths:
    checkpoint: str
    table: str
    snapshots: str

    @classmethod
    def under(cls, location: str) -> "StreamPaths":
        return cls(f"{location}/checkpoint", f"{location}/table", f"{location}/snapshots")


def _paths(spark: SparkSession, name: str, location: str | None) -> StreamPaths:
    return StreamPaths.under(location or new_location(spark, name))


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


def append_stream(stream: DataFrame, paths: StreamPaths, name: str) -> None:
    """Run a stateless stream into a Parquet file sink until the input is drained."""
    query = (
        stream.writeStream.format("parquet").queryName(name).outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.table)
    )
    _run(query)


def versioned_stream(stream: DataFrame, paths: StreamPaths, name: str, transform=None) -> None:
    """Run a stateful stream in update mode; each micro-batch's updated rows are written
    to ``<table>/batch_id=<n>`` (overwritten if the batch is replayed)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{paths.table}/{BATCH_COLUMN}={batch_id}")

    query = (
        stream.writeStream.queryName(name).outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def latest_versions(spark: SparkSession, paths: StreamPaths, keys: list[str], schema: T.StructType) -> DataFrame:
    """Each key's rows from the latest batch that updated it; an empty table if nothing arrived yet.

    The result is stored as a snapshot that names its last batch. The next call reads that
    snapshot and the batches after it, so the cost doesn't grow with the number of batches.
    """
    batches, snapshots = numbered_folders(spark, paths.table, BATCH_COLUMN), numbered_folders(spark, paths.snapshots, SNAPSHOT)
    last = max(snapshots, default=-1)
    new = {n: path for n, path in batches.items() if n > last}
    if not new:
        return spark.read.schema(schema).parquet(snapshots[last]) if snapshots else spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    rows = spark.read.schema(stored).option("basePath", paths.table).parquet(*new.values())
    if snapshots:
        rows = rows.unionByName(spark.read.schema(stored).parquet(snapshots[last]))
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(*keys))
    snapshot = f"{paths.snapshots}/{SNAPSHOT}={max(new)}"
    rows.withColumn("_last", newest).where(F.col(BATCH_COLUMN) == F.col("_last")).drop("_last").write.mode("overwrite").parquet(snapshot)
    return spark.read.schema(schema).parquet(snapshot)


def bucketed_by_name(entities: DataFrame, location: str) -> DataFrame:
    """Store the staged register once, bucketed by name key, for per-batch joins.

    Every micro-batch joins its pages with the register; with the register bucketed on
    the join key, only the batch is shuffled, not the register, on every trigger.
    """
    spark = entities.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stream_register_{uuid.uuid4().hex[:12]}"
    (entities.write.format("parquet").option("path", location)
     .bucketBy(buckets, "_name_key").sortBy("_name_key").saveAsTable(name))
    return spark.table(name)


def stream_pages_append(spark: SparkSession, tables_dir: str, token: str = ".au",
                        location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract page rows from archive records as they arrive; append them exactly once."""
    paths = _paths(spark, "stream_pages_append", location)
    records = read_table_stream(spark, tables_dir, "wat_records", max_files_per_trigger)
    append_stream(warc.extract_pages(records, token), paths, "pages_append")
    return spark.read.schema(EXTRACTED_PAGES).parquet(paths.table)


def stream_entities_append(spark: SparkSession, tables_dir: str, location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract register records from arriving XML members; append them exactly once."""
    paths = _paths(spark, "stream_entities_append", location)
    files = read_table_stream(spark, tables_dir, "register_files", max_files_per_trigger)
    append_stream(register_xml.extract_entities(files), paths, "entities_append")
    return spark.read.schema(EXTRACTED_ENTITIES).parquet(paths.table)


def _page_survivors(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the least valid row per (normalised url, normalised title)."""
    return least_row_per_key(
        staging.valid_pages(raw_stream),
        {"url_normalized": norm("url"), "company_name_normalized": norm("company_name")},
        PAGE_TEXT_COLUMNS,
    )


def _trimmed(pages: DataFrame) -> DataFrame:
    return pages.select(
        "url",
        F.trim("company_name").alias("company_name"),
        F.trim("industry").alias("industry"),
        "url_normalized",
        "company_name_normalized",
    )


def stream_dedupe_pages(spark: SparkSession, tables_dir: str, location: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate and deduplicate arriving raw page rows, whatever their arrival order."""
    paths = _paths(spark, "stream_dedupe_pages", location)
    raw = read_table_stream(spark, tables_dir, "crawl_companies", max_files_per_trigger)
    survivors = _page_survivors(raw)
    versioned_stream(survivors, paths, "dedupe_pages")
    return _trimmed(latest_versions(spark, paths, ["url_normalized", "company_name_normalized"], survivors.schema))


def stream_match_exact(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match arriving pages against the staged register and maintain the presence pairs."""
    paths = _paths(spark, "stream_match_exact", location)
    staged = staging.staged_entity_rows(
        inputs.raw_entities(spark, tables_dir), inputs.known_types(spark, tables_dir), as_of
    ).select("abn", "entity_name", norm("entity_name").alias("_name_key"))
    entities = bucketed_by_name(staged, new_location(spark, "stream_register"))

    def matched(batch: DataFrame) -> DataFrame:
        pages = _trimmed(batch)
        return pages.join(entities, pages["company_name_normalized"] == entities["_name_key"]).select(
            "abn", "url", "entity_name", "industry", "url_normalized", "company_name_normalized"
        )

    raw = read_table_stream(spark, tables_dir, "crawl_companies", max_files_per_trigger)
    survivors = _page_survivors(raw)
    versioned_stream(survivors, paths, "match_exact", matched)
    schema = matched(spark.createDataFrame([], survivors.schema)).schema
    latest = latest_versions(spark, paths, ["url_normalized", "company_name_normalized"], schema)
    return latest.select("abn", "url", "entity_name", "industry")


def stream_ingest_counts(spark: SparkSession, tables_dir: str, token: str = ".au",
                         location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-archive counts of records, metadata, bad records and page rows."""
    paths = _paths(spark, "stream_ingest_counts", location)
    records = read_table_stream(spark, tables_dir, "wat_records", max_files_per_trigger)
    counts = archive_counts(records, token)
    versioned_stream(counts, paths, "ingest_counts")
    return latest_versions(spark, paths, ["wat_path"], counts.schema).select(
        "wat_path", "records", "metadata_records", "bad_records", "page_rows"
    )
