"""Integer vectors in blocks, for searches of a query set against every row.

Rows are dealt by their id over shards of bounded size and packed into blocks. Queries
are packed into tiles, and each tile meets every shard, so neither side has to fit into
one task. A task keeps the best matches of the tile at hand; the lists that the shards
return are merged in a tree.

Vectors that are null or hold null or non-finite components take no part, nor do rows
without an id. Rows that share an id count once, with the least vector. Missing
components count as 0. Components are cut to 28 bits, so that a score fits 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.runtime import checkpointed

SHARD_ROWS, BLOCK_ROWS, TILE_ROWS = 1 << 18, 1 << 12, 1 << 10
LARGEST = 1 << 27
FAN_IN = 32
FOUND = "array<struct<rest: long, vec_id: long>>"


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector, label`` of the usable ``rows(vec_id, embedding, label)``; x becomes floor(scale * x)."""
    e = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & e.isNotNull() & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(e, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return rows.where(usable).select(F.col("vec_id").cast("long"), whole.alias("vector"), F.col("label").cast("long"))


def once(rows: DataFrame) -> DataFrame:
    """One row for each id."""
    return rows.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("r")).select("vec_id", "r.*")


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows of one matrix, padded with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """Doubles where they hold every inner product of the rows exactly, else 64-bit integers."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.float64 if largest < 1 << 53 else np.int64


def packed(rows: DataFrame, block_rows: int = BLOCK_ROWS, arrange: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``shard, block(ids, labels, width, vectors)``: all rows, ordered by id or as ``arrange(ids, labels, vectors)`` says."""
    shards = max(4 * rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // SHARD_ROWS))
    schema = "shard int, ids array<long>, labels array<long>, width int, vectors array<int>"

    def block(shard: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, labels, vectors = table["vec_id"].to_numpy(), table["label"].combine_chunks(), matrix(table["vector"].combine_chunks())
        order = arrange(ids, labels.fill_null(0).to_numpy(), vectors) if arrange else np.argsort(ids, kind="stable")
        columns = [[shard], [ids[order]], [labels.take(pa.array(order))], [vectors.shape[1]], [vectors[order].reshape(-1).astype(np.int32)]]
        kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "ids", "labels", "width", "vectors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, shard = [], 0, 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                shard = batch.column("shard")[0].as_py()
                part = batch.slice(at, block_rows - n)
                held.append(part)
                at, n = at + part.num_rows, n + part.num_rows
                if n == block_rows:
                    yield block(shard, held)
                    held, n = [], 0
        if held:
            yield block(shard, held)

    dealt = once(rows.repartition(shards, "vec_id")).withColumn("shard", F.spark_partition_id())
    return checkpointed(dealt.mapInArrow(pack, schema))


def tiled(queries: DataFrame) -> DataFrame:
    """``tile, queries``: the query rows in lists of about ``TILE_ROWS``."""
    tiles = max(1, -(-queries.count() // TILE_ROWS))
    return checkpointed(queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias("tile")).agg(F.collect_list(F.struct(*queries.columns)).alias("queries")))


def against_blocks(tiles: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each tile beside each block, a tile's rows of one shard in succession."""
    last = blocks.agg(F.max("shard")).first()[0]
    shards = (last or 0) + 1
    everywhere = tiles.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    return everywhere.repartition(shards, "shard").hint("merge").join(blocks.repartition(shards, "shard"), "shard")


def merged(lists: DataFrame, keys: list[str], k: Column | int) -> DataFrame:
    """``keys, found``: the first k entries over all shards' lists ``found``, merged in a tree."""
    lists = checkpointed(lists)
    last = lists.agg(F.max("shard")).first()[0] or 0
    while True:
        last //= FAN_IN
        joined = F.array_sort(F.flatten(F.collect_list("found")))
        lists = lists.groupBy(*keys, F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(F.slice(joined, 1, k).alias("found"))
        if not last:
            return lists.drop("shard")
