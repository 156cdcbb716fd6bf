"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles (ASCII letters lower-cased,
words split at ASCII white space; a shorter text is one shingle). Documents with equal
sets are one node. Each node gets 128 minima: groups of four form 32 band keys, which
bring candidates together, and the two low bits of every minimum are packed into a
signature. Counting equal bit pairs, corrected for the quarter that agree by chance,
estimates the similarity and drops hopeless candidates; the rest are confirmed on their
full texts, so every link is exact.

Buckets are never expanded into all pairs: first every member meets its bucket's centre,
the text that shares the most buckets with others and so lies nearest to the source of
a group of copies. Members that still lie in different components then meet only over a
shingle that is rare for both: with each text's shingles ordered by rarity, the rarest
common one of a linked pair lies so far to the front that enough others can follow it.
Texts that differ from their group in shingles of their own thus meet nobody.

Null, empty and white-space texts have no shingles and link with nothing. Rows that
share a doc_id keep one row each; a null doc_id never names a component of others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reglink.llm.batches import hashed_words, mixed, text_blocks
from reglink.operators.components import component_stars
from reglink.runtime import checkpointed, spread

SHINGLE_WORDS = 5
MINIMA, BAND_ROWS = 128, 4
HASHED_TOGETHER = 1 << 18
# Agreeing bit pairs below which a pair at the threshold is over five standard deviations off.
SLACK_DEVIATIONS = 5.0
BASE = np.uint64(0x9E3779B97F4A7C15)


def _shingles(documents: list[list[bytes]]) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each document."""
    words, starts = hashed_words(documents)
    rolled = words[: max(0, len(words) - SHINGLE_WORDS + 1)].copy()
    for k in range(1, SHINGLE_WORDS):
        rolled = rolled * BASE + words[k : k + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(words[a:b].tobytes())] if b > a else [], np.uint64))
    return sets


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of the hash functions."""
    random = np.random.default_rng(7)
    factor = random.integers(1, 2**63, (MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    return factor, random.integers(0, 2**63, (MINIMA, 1), np.uint64)


def _minima(hashes: np.ndarray, factor: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    least = np.full(len(factor), 2**32 - 1, np.uint64)
    step = HASHED_TOGETHER // len(factor)
    for i in range(0, len(hashes), step):
        values = (hashes[None, i : i + step] * factor + offset) >> np.uint64(32)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _low_bits(least: np.ndarray) -> np.ndarray:
    """The two low bits of every minimum: all first bits packed, then all second ones."""
    return np.packbits([least & np.uint64(1), (least >> np.uint64(1)) & np.uint64(1)], axis=1).reshape(-1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factor, offset = _hash_family()
    for block in text_blocks(batches, "text"):
        sizes, keys, bits, bands = [], [], [], []
        for hashes in _shingles([(t or b"").lower().split() for t in block.column("text").to_pylist()]):
            sizes.append(len(hashes))
            if not len(hashes):
                keys.append(None), bits.append(None), bands.append(None)
                continue
            least = _minima(hashes, factor, offset)
            rolled = np.arange(MINIMA // BAND_ROWS, dtype=np.uint64)
            for column in least.reshape(-1, BAND_ROWS).T:
                rolled = mixed(rolled * BASE + column)
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            bits.append(_low_bits(least))
            bands.append(rolled.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bits, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "node", "bits", "bands"],
        )


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        sets = _shingles([t.lower().split() for t in block.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([block.column("node"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def _agreeing(a: Column, b: Column) -> Column:
    """How many of the retained bit pairs are equal."""
    plane = MINIMA // 64
    differ = [F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + plane].bitwiseXOR(b[i + plane]))) for i in range(plane)]
    return F.lit(MINIMA) - sum(differ[1:], differ[0])


def least_agreement(threshold: float) -> int:
    """Agreeing bit pairs that a pair of this similarity reaches almost surely."""
    agree = threshold + (1 - threshold) / 4
    return int(MINIMA * agree - SLACK_DEVIATIONS * (MINIMA * agree * (1 - agree)) ** 0.5)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                a, b = ([t.lower().split() for t in part.column(c).to_pylist()] for c in ("text_a", "text_b"))
                keep = []
                for x, y in zip(_shingles(a), _shingles(b)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["src", "dst"]).filter(pa.array(keep))

    return run


def _rare_shingles(held: DataFrame, percent: int) -> DataFrame:
    """``row, shingle, following``: those of ``held(row, n_shingles, shingle)`` that can be the rarest one common to a linked pair.

    ``following`` counts the text's shingles from this one on, rarest first. A text links
    only with texts that hold ``percent`` of its shingles, so fewer than that cannot follow.
    Each shingle occurs once per text, so none holds a large share of the rows.
    """
    counted = held.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    rank = F.row_number().over(Window.partitionBy("row").orderBy("n", "shingle"))
    ranked = counted.withColumn("following", F.col("n_shingles") - rank + 1)
    return ranked.where((F.col("n") > 1) & (F.col("following") * 100 >= F.col("n_shingles") * percent)).select("row", "shingle", "following")


def near_duplicates(docs: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the least doc_id reachable over links of at least the threshold.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
    signed = checkpointed(spread(texts).mapInArrow(
        _sign, "doc_id long, text_hash long, n_shingles long, node binary, bits array<long>, bands array<long>"))
    nodes = checkpointed(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash", "bits", "bands", "n_shingles")).alias("r"), F.min("doc_id").alias("least_id"),
    ).select("node", "least_id", "r.*"))
    buckets = nodes.select("node", "bits", "n_shingles", F.posexplode("bands").alias("band", "key"))
    crowded = buckets.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowd = checkpointed(buckets.join(crowded, ["band", "key"]))
    weighed = crowd.join(crowd.groupBy("node").agg(F.sum("n").alias("weight")), "node")
    centres = weighed.groupBy("band", "key").agg(F.max(F.struct("weight", "node", "bits", "n_shingles")).alias("centre"))
    members = checkpointed(crowd.drop("n").join(centres, ["band", "key"]))

    def similar(a: str, b: str) -> Column:
        sizes = F.least(f"{a}n_shingles", f"{b}n_shingles") * 100 >= F.greatest(f"{a}n_shingles", f"{b}n_shingles") * threshold_percent
        return sizes & (_agreeing(F.col(f"{a}bits"), F.col(f"{b}bits")) >= least_agreement(threshold_percent / 100))

    def texts_of(wanted: DataFrame) -> DataFrame:
        found = wanted.distinct().join(nodes.select("node", "doc_id", "text_hash"), "node")
        same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["text_hash"] == found["text_hash"])
        return checkpointed(texts.join(found, same).select("node", "text").dropDuplicates(["node"]))

    def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
        joined = pairs.join(full.select(F.col("node").alias("src"), F.col("text").alias("text_a")), "src").join(
            full.select(F.col("node").alias("dst"), F.col("text").alias("text_b")), "dst")
        return checkpointed(joined.select("src", "dst", "text_a", "text_b").mapInArrow(_confirm(threshold_percent), "src binary, dst binary"))

    to_centre = checkpointed(members.where(F.col("node") != F.col("centre.node")).where(similar("", "centre.")).select(
        F.least("centre.node", "node").alias("src"), F.greatest("centre.node", "node").alias("dst")).distinct())
    links = confirmed(to_centre, texts_of(to_centre.select(F.col("src").alias("node")).union(to_centre.select("dst"))))
    stars = component_stars(links)
    # Members of a bucket that the first round left in different components.
    placed = members.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node")).select(
        "band", "key", "node", "bits", "n_shingles", "component")
    mixed_buckets = placed.groupBy("band", "key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    rest = checkpointed(placed.join(mixed_buckets.select("band", "key"), ["band", "key"]).select("node", "component", "bits", "n_shingles")
                        .dropDuplicates(["node"]).withColumn("row", F.monotonically_increasing_id()))
    full = texts_of(rest.select("node"))
    listed = full.mapInArrow(_shingle_lists, "node binary, shingles array<long>").join(rest.select("node", "row", "n_shingles"), "node")
    rare = checkpointed(_rare_shingles(listed.select("row", "n_shingles", F.explode("shingles").alias("shingle")), threshold_percent))
    placed_rare = rare.join(rest, "row")
    a, b = placed_rare.alias("a"), placed_rare.alias("b")
    # At most the shingles from the common one on can be common too, if it is the rarest of them.
    enough = F.least("a.following", "b.following") * (100 + threshold_percent) >= (F.col("a.n_shingles") + F.col("b.n_shingles")) * threshold_percent
    across = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")) & enough & similar("a.", "b."))
    pairs = across.select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct()
    pairs = checkpointed(pairs.join(to_centre, ["src", "dst"], "left_anti"))
    stars = component_stars(links.unionByName(confirmed(pairs, full)))
    placed = checkpointed(nodes.select("node", "least_id").join(stars, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labelled = placed.join(least, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "text_hash", "n_shingles", "node").join(labelled, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")
