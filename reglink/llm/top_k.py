"""Exact nearest rows by inner product, from tiled matrix products.

Tiles of queries are multiplied with blocks of rows. Each product is cut to its best
columns at once, and the short lists are merged per query: within the task first, then
over the shards in a tree. Ties go to the smaller id, and a query never finds itself.
Which rows take part is said in ``vector_blocks``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.llm.vector_blocks import against_blocks, exact_type, integer_vectors, matrix, merged, once, packed, tiled

NONE = 1 - (1 << 63)


def best_columns(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each row's k best columns, best first; ``NONE`` fills up short rows."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero(scores >= least[:, None])
    else:
        row, column = np.nonzero(np.ones(scores.shape, bool))
    score, name = scores[row, column], (ids if ids.ndim == 2 else np.broadcast_to(ids, scores.shape))[row, column]
    order = np.lexsort((name, -score, row))
    row, score, name = row[order], score[order], name[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    top, names = np.full((len(scores), k), NONE), np.zeros((len(scores), k), np.int64)
    keep = rank < k
    top[row[keep], rank[keep]], names[row[keep], rank[keep]] = score[keep], name[keep]
    return top, names


def tile_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all queries with all vectors."""
    width = min(queries.shape[1], vectors.shape[1])
    kind = exact_type(queries, vectors)
    return (queries[:, :width].astype(kind) @ vectors[:, :width].astype(kind).T).astype(np.int64)


def nearest(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best rows for every query among ``embeddings(vec_id, embedding)``."""
    rows = integer_vectors(embeddings.select("vec_id", "embedding", F.lit(None).cast("long").alias("label")), scale)
    pairs = against_blocks(tiled(once(rows.where(is_query)).drop("label")), packed(rows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            held = top != NONE
            entries = pa.StructArray.from_arrays([pa.array(-top[held]), pa.array(names[held])], ["rest", "vec_id"])
            offsets = np.concatenate([[0], np.cumsum(held.sum(axis=1))]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(query_ids), pa.array(np.full(len(query_ids), shard, np.int32)), pa.ListArray.from_arrays(offsets, entries)], ["query_id", "shard", "found"])

        tile = shard = None
        for batch in batches:
            for i in range(batch.num_rows):
                if (batch.column("tile")[i].as_py(), batch.column("shard")[i].as_py()) != (tile, shard):
                    if tile is not None:
                        yield result()
                    tile, shard = batch.column("tile")[i].as_py(), batch.column("shard")[i].as_py()
                    queries = batch.column("queries")[i].values
                    query_ids, points = queries.field("vec_id").to_numpy(), matrix(queries.field("vector"))
                    top, names = np.full((len(query_ids), k), NONE), np.zeros((len(query_ids), k), np.int64)
                ids = batch.column("ids")[i].values.to_numpy()
                scores = tile_scores(points, batch.column("vectors")[i].values.to_numpy().reshape(len(ids), batch.column("width")[i].as_py()))
                at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
                own = ids[at] == query_ids
                scores[np.flatnonzero(own), at[own]] = NONE
                new, new_names = best_columns(scores, ids, k)
                top, names = best_columns(np.hstack([top, new]), np.hstack([names, new_names]), k)
        if tile is not None:
            yield result()

    lists = pairs.select("tile", "shard", "queries", "ids", "width", "vectors").mapInArrow(search, "query_id long, shard int, found array<struct<rest: long, vec_id: long>>")
    return merged(lists, ["query_id"], k).select("query_id", F.posexplode("found").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.rest")).alias("score"))
