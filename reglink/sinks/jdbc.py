"""Append or overwrite a table over JDBC, with bounded connections and batched inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reglink.sinks.tables import WRITE_MODES


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 1000,
    max_connections: int = 150,
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` into ``table`` at ``url``.

    ``max_connections`` caps concurrent writers (Spark coalesces to that many
    partitions); ``batch_size`` rows go per insert batch. Connection settings such as
    user, password and driver come from ``properties``; none are built in. Errors
    propagate and fail the job.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    writer = (
        df.write.format("jdbc").mode(mode)
        .option("url", url).option("dbtable", table)
        .option("batchsize", batch_size).option("numPartitions", max_connections)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` at ``url`` (for raw tables kept in a database)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
