"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference tables at or below this many rows may be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Uses the folder already set on the SparkContext, else ``spark.checkpoint.dir``
    from the session configuration. Checkpoints and the tables this library writes
    live under it, so every executor can read them and lost work can be rebuilt. Only a
    local session, which has no other machines, gets a temporary folder if none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="reglink-")
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure it to a folder that all "
                "executors share before running jobs that checkpoint or write tables"
            )
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for a table or stream this run owns."""
    return f"{shared_dir(spark)}/reglink/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df`` once (an
    eager RDD checkpoint of an unpersisted plan computes it twice) and stores it
    columnar. Lost executors re-read the files instead of recomputing upstream work.
    """
    spark = df.sparkSession
    location = new_location(spark, "materialized")
    df.write.parquet(location, compression=compression)
    return spark.read.schema(df.schema).parquet(location)


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Counting a reference table is a cheap job; above ``max_rows`` the frame is
    returned unchanged and Spark plans an ordinary shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` so that a join with it shuffles both sides and broadcasts neither.

    Spark judges a side by the compressed size of its files and takes exploded rows for
    no larger, so it may send far more rows through the driver than fit there.
    """
    return df.hint("merge")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores if it arrives in fewer partitions.

    Large inputs already scan as many splits and pass through unchanged; a small table
    stored as one Parquet row group would otherwise parse on a single core. Streaming
    frames pass through unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def balanced(df: DataFrame) -> DataFrame:
    """Spread ``df`` evenly before CPU-heavy per-row work, splitting skewed partitions.

    Small inputs are spread over the cores as by ``spread``; larger ones get a rebalance,
    which adaptive execution uses to split partitions that hold too many rows (such as
    one register member with a third of all records) and to merge tiny ones. This costs
    a shuffle, so it is used on register-sized data, not on crawl-sized inputs that
    arrive already split.
    """
    if df.isStreaming:
        return df
    spread_out = spread(df)
    if spread_out is not df:
        return spread_out
    return df.hint("rebalance")
