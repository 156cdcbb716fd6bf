"""Hard negatives for contrastive training, found through packed R-trees.

Every block of rows is packed into an R-tree by sort-tile-recursive order: label first,
then the coordinates of greatest spread. The least and greatest value of each coordinate
in a box bound the inner product of anything inside with an anchor. A best-first queue
opens boxes by that bound and leaves out those whose interval misses the score window or
that lie strictly below the last place of a full list, so the result is exact.

An anchor's positives are its best rows of the same label. For each of them the best rows
of another label are returned whose score lies within a window of shares of the
positive's score. Ties go to the smaller id. Rows without a label take no part; which
vectors do is said in ``vector_blocks``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.llm.vector_blocks import FOUND, against_blocks, exact_type, integer_vectors, matrix, merged, once, packed, tiled
from reglink.runtime import checkpointed

TREE_ROWS, LEAF_ROWS, FAN_OUT = 1 << 15, 64, 16
FAR = float("inf")


def packing_order(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order: slabs along one axis, each cut along the next."""
    axes = [labels, *vectors.T[np.argsort(-vectors.std(axis=0), kind="stable")]] if len(ids) else []

    def place(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // LEAF_ROWS)
        if leaves <= 1 or axis == len(axes):
            return [rows]
        slabs = max(2, int(np.ceil(leaves ** (1 / (len(axes) - axis))))) if axis else leaves
        rows = rows[np.argsort(axes[axis][rows], kind="stable")]
        if not axis:  # one slab for each label
            parts = np.split(rows, np.flatnonzero(np.diff(labels[rows])) + 1)
        else:
            size = LEAF_ROWS * -(-leaves // slabs)
            parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        return [leaf for part in parts for leaf in place(part, axis + 1)]

    return np.concatenate(place(np.arange(len(ids)), 0)) if len(ids) else np.arange(0)


class RTree:
    """Boxes over rows in packing order; level 0 holds the leaves, the last level the root's children."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = []
        low = high = vectors
        least = most = labels
        step = LEAF_ROWS
        while True:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            least, most = np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)
            self.levels.append((low, high, least, most))
            if len(low) <= FAN_OUT:
                break
            step = FAN_OUT

    def search(self, point: np.ndarray, label: int, same: bool, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each score window, the k best ``(-score, id)`` of the same or of other labels."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        up, down = np.maximum(point, 0), np.minimum(point, 0)

        def wanted(low: float, high: float) -> bool:
            """Whether scores in this interval can enter a list."""
            return any(high >= a and low <= b and (len(f) < k or high >= -f[-1][0]) for (a, b), f in zip(windows, found))

        queue: list[tuple] = []

        def push(level: int, start: int, end: int) -> None:
            low, high, least, most = (a[start:end] for a in self.levels[level])
            greatest, smallest = high @ up + low @ down, low @ up + high @ down
            fits = (least <= label) & (label <= most) if same else (least != label) | (most != label)
            for i in np.flatnonzero(fits):
                if wanted(smallest[i], greatest[i]):
                    heapq.heappush(queue, (-greatest[i], level, start + int(i), smallest[i]))

        push(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            greatest, level, node, smallest = heapq.heappop(queue)
            if not wanted(smallest, -greatest):
                continue
            if level:
                push(level - 1, node * FAN_OUT, (node + 1) * FAN_OUT)
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores, fits = self.vectors[rows] @ point, (self.labels[rows] == label) == same
            for w, (a, b) in enumerate(windows):
                least = max(a, -found[w][-1][0]) if len(found[w]) == k else a
                inside = np.flatnonzero(fits & (scores >= least) & (scores <= b))
                if len(inside):
                    found[w] = sorted(found[w] + list(zip((-scores[inside]).tolist(), self.ids[rows][inside].tolist())))[:k]
        return found


def _searched(tiles: DataFrame, trees: DataFrame, k: int, same: bool, shares: tuple[int, int] | None) -> DataFrame:
    """``anchor_id, label, vector, positive, shard, found`` from every tree; ``positive`` is null where no window is asked for."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                anchors = batch.column("queries")[i].values
                ids, labels = batch.column("ids")[i].values.to_numpy(), batch.column("labels")[i].values.to_numpy()
                vectors = batch.column("vectors")[i].values.to_numpy().reshape(len(ids), batch.column("width")[i].as_py())
                points = matrix(anchors.field("vector"))
                width, kind = min(points.shape[1], vectors.shape[1]), exact_type(points, vectors)
                tree, points = RTree(ids, labels, vectors[:, :width].astype(kind)), points[:, :width].astype(kind)
                names, positives, lists = [], [], []
                wanted = anchors.field("positives").to_pylist() if shares else [None] * len(anchors)
                for anchor, label, point, held in zip(anchors.field("vec_id").to_pylist(), anchors.field("label").to_pylist(), points, wanted):
                    if held is None:
                        # One more than asked for, as the anchor is among its own label's rows.
                        found = tree.search(point, label, same, [(-FAR, FAR)], k + 1)[0]
                        results = [(None, [f for f in found if f[1] != anchor][:k])]
                    else:
                        scores = sorted({-p["rest"] for p in held})
                        windows = [(-(-shares[0] * s // 100), shares[1] * s // 100) for s in scores]
                        by_score = dict(zip(scores, tree.search(point, label, same, windows, k)))
                        results = [(p, by_score[-p["rest"]]) for p in held]
                    for positive, found in results:
                        names.append(anchor), positives.append(positive), lists.append([{"rest": int(r), "vec_id": v} for r, v in found])
                entry = pa.struct([("rest", pa.int64()), ("vec_id", pa.int64())])
                shard = pa.array([batch.column("shard")[i].as_py()] * len(names), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(positives, entry), shard, pa.array(lists, pa.list_(entry))], ["anchor_id", "positive", "shard", "found"])

    pairs = against_blocks(tiles, trees).select("shard", "queries", "ids", "labels", "width", "vectors")
    return pairs.mapInArrow(search, f"anchor_id long, positive struct<rest: long, vec_id: long>, shard int, found {FOUND}")


def mined(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``embeddings(vec_id, embedding, label)``.

    ``shares``: least and greatest score of a negative, in hundredths of the positive's.
    """
    rows = integer_vectors(embeddings.where("label IS NOT NULL"), scale)
    trees = packed(rows, TREE_ROWS, packing_order)
    anchors = checkpointed(once(rows.where(is_anchor)))
    near = merged(_searched(tiled(anchors), trees, positives, True, None).drop("positive"), ["anchor_id"], positives)
    with_positives = anchors.join(near.select(F.col("anchor_id").alias("vec_id"), F.col("found").alias("positives")), "vec_id")
    hard = merged(_searched(tiled(with_positives), trees, negatives, False, shares), ["anchor_id", "positive"], negatives)
    return hard.select("anchor_id", "positive", F.posexplode("found").alias("rank", "hit")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("negative_id"),
        (-F.col("positive.rest")).alias("positive_score"), (-F.col("hit.rest")).alias("negative_score"))
