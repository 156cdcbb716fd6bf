"""Near-duplicate embeddings through a permutation index over reference points.

A vector is described by its nearest pivots. Vectors that share at least two of them
meet in an inverted list, which is kept per pair of pivots so that lists stay short.
Lists are compared in square blocks, long ones by many tasks, and every link is verified
by its cosine in double precision. A pair that meets in several lists counts in the
first. Equal vectors are compared once and counted with their number.

The number of pivots grows with the square root of the vectors; pivots are a bounded
sample, but every vector is indexed. No two pivots lie within twice the angle of a link:
a large group of near copies would else hold many pivots, all about equally near, and
its members would seldom share two. Vectors that are null, zero, or hold null or
non-finite components link with nothing, as do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.operators.components import component_stars
from reglink.runtime import checkpointed, spread

NEAREST = 6
MAX_PIVOTS = 2048
# Vectors looked at for each wanted pivot, as those close to a chosen one are passed over.
CANDIDATES = 4
BLOCK = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    m = np.stack(vectors.to_numpy()).astype(np.float64)
    m /= np.abs(m).max(axis=1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _apart(points: np.ndarray, wanted: int, closest: float) -> np.ndarray:
    """The first ``wanted`` points whose cosines with each other stay below ``closest``."""
    chosen, n = np.empty_like(points[:wanted]), 0
    for point in points:
        if n == len(chosen):
            break
        if not (chosen[:n] @ point >= closest).any():
            chosen[n] = point
            n += 1
    return chosen[:n]


def _forest(linked: np.ndarray) -> np.ndarray:
    """A parent for every row of a symmetric link matrix; -1 for roots."""
    parent, seen = np.full(len(linked), -1), np.zeros(len(linked), bool)
    for root in range(len(linked)):
        if seen[root]:
            continue
        seen[root], todo = True, [root]
        while todo:
            at = todo.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            parent[new], seen[new] = at, True
            todo.extend(new)
    return parent


def embedding_links(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings(vec_id, embedding)``."""
    e = F.col("embedding")
    # Components are summed only where all are finite, and a zero vector has no direction.
    usable = (F.size(e) > 0) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(usable, e.cast("array<double>")).alias("embedding"))
    rows = checkpointed(spread(rows).withColumn("node", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json(F.struct("embedding")), 256))))
    nodes = checkpointed(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    count = nodes.count()
    wanted = int(min(MAX_PIVOTS, max(32, 2 * count**0.5)))
    pivots: dict[int, np.ndarray] = {}
    for r in nodes.select(F.size("embedding").alias("d")).distinct().collect():
        chosen = nodes.where(F.size("embedding") == r.d).orderBy("node").limit(CANDIDATES * wanted).select("embedding").toPandas()
        pivots[r.d] = _apart(_unit(chosen["embedding"]), wanted, 2 * threshold**2 - 1)
    shared = nodes.sparkSession.sparkContext.broadcast(pivots)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["embedding"].str.len()):
                points = shared.value[size]
                near = np.argsort(-(_unit(part["embedding"]) @ points.T), axis=1, kind="stable")[:, :NEAREST]
                yield part.assign(pivots=list(np.sort(near, axis=1).astype(np.int32)))

    described = checkpointed(nodes.select("node", "copies", "embedding").mapInPandas(describe, "node string, copies long, embedding array<double>, pivots array<int>"))
    width = 1 << 12

    @F.pandas_udf("array<int>")
    def pairs(near: pd.Series) -> pd.Series:
        return near.map(lambda p: [int(a) * width + int(b) for a, b in combinations(p, 2)] or [int(p[0]) * width])

    lists = described.select("node", F.size("embedding").alias("d"), F.explode(pairs("pivots")).alias("list"))
    sizes = lists.groupBy("d", "list").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    placed = lists.join(sizes, ["d", "list"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Every pair of a list's blocks is one group: each row joins the groups of its block.
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    grouped = other.select("node", "d", "list", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(described, "node")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        unit, near = _unit(frame["embedding"]), np.stack(frame["pivots"].to_numpy())
        linked = unit @ unit.T >= threshold
        if frame["i"].iat[0] != frame["j"].iat[0]:
            own = frame["own"].to_numpy()
            linked &= own[:, None] != own[None, :]
        np.fill_diagonal(linked, False)
        if linked.any():
            # Pairs that share a pivot before this list's second one, besides its first, met in an earlier list.
            first, second = divmod(int(frame["list"].iat[0]), width)
            row, column = np.nonzero((near < second) & (near != first))
            points, at = np.unique(near[row, column], return_inverse=True)
            holds = np.zeros((len(near), len(points)), np.float32)
            holds[row, at] = 1
            linked &= holds @ holds.T == 0
        links, parent = linked @ frame["copies"].to_numpy(), _forest(linked)
        names = frame["node"].to_numpy()
        found = links > 0
        return pd.DataFrame({"node": names[found], "links": links[found], "parent": np.where(parent >= 0, names[parent], None)[found]})

    met = checkpointed(grouped.groupBy("d", "list", "i", "j").applyInPandas(compare, "node string, links long, parent string"))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    stars = component_stars(met.where("parent IS NOT NULL").select(F.col("node").alias("src"), F.col("parent").alias("dst")))
    placed = nodes.drop("embedding").join(links, "node", "left").join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = checkpointed(placed)
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = placed.join(least, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.drop("embedding").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
