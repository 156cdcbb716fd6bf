"""Shards of nearly equal size by histogram sort.

Documents are ordered by doc_id (rows with the same id by their stored position).
Splitters are found without sorting: every partition sums the bytes below a set of
candidate boundaries, and the candidates close in on each target until it is met or no
key lies between them. Only then are the documents exchanged, once, into pieces of bounded
size; the pieces' totals place each document in its shard. Every shard is stored as a
folder of its own, which holds its documents whole.

A null text has no bytes; each row counts one byte more than its text. A null doc_id
sorts as the least id. An id that holds many rows is split by position like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglink.runtime import checkpointed, new_location, spread

PIECE_BYTES = 32 << 20
PROBES = 64
LEAST_ID = -(1 << 63)


def _bytes_below(rows: DataFrame, column: str, probes: list[int]) -> np.ndarray:
    """Exact bytes of rows with ``column`` under each of the ascending probes."""
    edges = np.array(probes, np.int64)

    def histogram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(edges) + 1, np.int64)
        for frame in frames:
            np.add.at(sums, np.searchsorted(edges, frame[column].to_numpy(), side="right"), frame["size"].to_numpy())
        yield pd.DataFrame({"slot": np.flatnonzero(sums), "bytes": sums[sums > 0]})

    counted = rows.select(column, "size").mapInPandas(histogram, "slot int, bytes long").groupBy("slot").agg(F.sum("bytes").alias("bytes"))
    sums = np.zeros(len(edges) + 1, np.int64)
    for r in counted.collect():
        sums[r.slot] = r.bytes
    return np.cumsum(sums)[:-1]


def splitters(rows: DataFrame, column: str, targets: list[int], tolerance: int) -> list[tuple[int, int]]:
    """For each target, the largest key found with at most that many bytes below it, and those bytes.

    Probing ends once the bytes are within ``tolerance`` or the key is exact.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    ranges = [(low, high + 1, 0)] * len(targets)  # (a key with few enough bytes below, one with too many, bytes below the first)
    while True:
        open_ranges = {(a, b) for (a, b, below), t in zip(ranges, targets) if b - a > 1 and t - below > tolerance}
        if not open_ranges:
            return [(a, below) for a, _, below in ranges]
        probes = sorted({min(a + (b - a) * k // PROBES, 2**63 - 1) for a, b in open_ranges for k in range(1, PROBES)})
        below = _bytes_below(rows, column, probes)
        for i, target in enumerate(targets):
            a, b, known = ranges[i]
            inside = [(p, int(n)) for p, n in zip(probes, below) if a < p < b]
            fits = [(p, n) for p, n in inside if n <= target]
            over = [p for p, n in inside if n > target]
            ranges[i] = (*((fits[-1][0], over[0] if over else b) if fits else (a, over[0] if over else b)), fits[-1][1] if fits else known)


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.001, location: str | None = None) -> DataFrame:
    """Store ``docs(doc_id, text, ...)`` in shards, one folder ``shard=N`` each, and return the rows as stored.

    Beside all columns of ``docs`` a row has ``slot``, its place in the shard, ``size`` and
    ``text_crc32``. Shards hold nearly equal bytes (off by the tolerance and one row); slots
    count from 0.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    whole = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    rows = checkpointed(spread(whole.withColumns({"size": size, "key": F.coalesce("doc_id", F.lit(LEAST_ID))}))
                        .withColumn("position", F.monotonically_increasing_id()), compression="zstd")
    location = location or new_location(docs.sparkSession, "shards")
    placed = _placed(rows, shards, tolerance).select(*whole.columns, "slot", "shard")
    placed.write.partitionBy("shard").parquet(location, compression="zstd")
    stored = docs.sparkSession.read.schema(placed.schema).parquet(location)
    return stored.withColumns({"size": size, "text_crc32": F.crc32(F.col("text").cast("binary"))})


def _placed(rows: DataFrame, shards: int, tolerance: float) -> DataFrame:
    """``rows(key, position, size, ...)`` with their ``shard`` and ``slot``."""
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    pieces = shards * max(1, -(-total // (shards * PIECE_BYTES)))
    slack = int(total / pieces * tolerance)
    targets = [total * i // pieces for i in range(1, pieces)]
    found = splitters(rows, "key", targets, slack)
    cuts = []
    # A target still far off lies inside the rows of one id: split those by position.
    for (key, below), target in zip(found, targets):
        cuts.append((key, None, target - below) if target - below > slack else (key, -1, 0))
    for key in {k for k, position, _ in cuts if position is None}:
        inside = [i for i, c in enumerate(cuts) if c[0] == key and c[1] is None]
        same = rows.where(F.col("key") == key)
        for i, (position, _) in zip(inside, splitters(same, "position", [cuts[i][2] for i in inside], slack)):
            cuts[i] = (key, position, 0)
    keys = [(k, p) for k, p, _ in cuts]

    @F.pandas_udf("int")
    def piece_of(key: pd.Series, position: pd.Series) -> pd.Series:
        k, p = key.to_numpy(), position.to_numpy()
        piece = np.zeros(len(k), np.int32)
        for cut_key, cut_position in keys:
            piece += (k > cut_key) | ((k == cut_key) & (p >= cut_position))
        return pd.Series(piece)

    placed = rows.withColumn("piece", piece_of("key", "position"))
    shard = F.floor(F.col("piece") * shards / pieces).cast("int")
    counts = placed.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).withColumn("shard", shard)
    # One row per piece, so this window is small.
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("piece").orderBy("key", "position")) - 1
    return placed.withColumn("within", within).join(F.broadcast(offsets), "piece").withColumn(
        "slot", (F.col("offset") + F.col("within")).cast("long"))
