"""Tables on shared storage: append-only raw tables, quarantines and published models.

Raw tables are Parquet folders partitioned by ``load_id``: every load is one
partition, so an append never rewrites earlier loads, a load can be read back alone,
and an overwrite replaces the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reglink.runtime import new_location

LOAD_COLUMN = "load_id"
WRITE_MODES = ("append", "overwrite")


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    return mode


def write_load(df: DataFrame, location: str, mode: str = "append", load_id: str | None = None) -> str:
    """Write ``df`` as one load of the raw table at ``location``; return the load id.

    ``append`` adds a partition; ``overwrite`` replaces the table with this load.
    Write errors propagate and fail the job.
    """
    _check_mode(mode)
    load_id = load_id or uuid.uuid4().hex
    (df.withColumn(LOAD_COLUMN, F.lit(load_id))
       .write.mode(mode).partitionBy(LOAD_COLUMN).parquet(location))
    return load_id


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType(), True)])


def read_raw(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Every load of the raw table, with the declared columns."""
    return spark.read.schema(_with_load(schema)).parquet(location).select(*schema.names)


def read_load(spark: SparkSession, location: str, schema: T.StructType, load_id: str) -> DataFrame:
    """One load of the raw table (partition pruning reads only its folder)."""
    table = spark.read.schema(_with_load(schema)).parquet(location)
    return table.where(F.col(LOAD_COLUMN) == load_id).select(*schema.names)


def write_table(df: DataFrame, name: str, location: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return it read back from storage."""
    spark = df.sparkSession
    location = location or new_location(spark, name)
    df.write.mode(_check_mode(mode)).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def publish(df: DataFrame, name: str, location: str) -> DataFrame:
    """Publish ``df`` as the catalog table ``name``, stored in a new folder under ``location``.

    Rows are written first; then the name moves to the new folder at once. Readers thus
    see the old table or the new one, never a part of it, and a failed run changes
    nothing. Earlier versions stay in their folders. Returns this version.
    """
    spark = df.sparkSession
    version = f"{location}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    stored = spark.read.schema(df.schema).parquet(version)
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=version, source="parquet", schema=df.schema)
    return stored


def observed(df: DataFrame, **counts: Column) -> tuple[DataFrame, Observation]:
    """``df`` and its counts, which are known once ``df`` has been written: no second pass is made for them."""
    observation = Observation()
    return df.observe(observation, *(F.coalesce(c, F.lit(0)).alias(name) for name, c in counts.items())), observation
