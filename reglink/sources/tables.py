"""Read the project's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglink.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (one Parquet file or folder per table)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _storage(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def numbered_folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """Completely written tables ``<path>/<name>=<number>`` by number."""
    if not _is_directory(spark, path):
        return {}
    fs, hpath = _storage(spark, path)
    folders = [str(f.getPath().toString()) for f in fs.listStatus(hpath) if f.isDirectory() and f.getPath().getName().startswith(f"{name}=")]
    return {int(f.rsplit("=", 1)[1]): f for f in folders if fs.exists(_storage(spark, f"{f}/_SUCCESS")[1])}


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files, with the declared schema.

    A table stored as a folder is watched directly; a single-file table is watched
    through its parent folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
