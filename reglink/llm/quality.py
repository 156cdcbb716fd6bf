"""Text quality by a factorisation machine.

A document's features are its hashed words, bins of structure statistics and its
recorded length. Besides a weight, every feature has a short vector; the product of two
features' vectors is the weight of their interaction. All interactions together cost
linear time: half of the squared sum minus the sum of squares.

Empty and null texts are scored by their statistics alone. Without labelled texts of
both classes every score is the share of good ones (one half if there are none).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.batches import text_blocks
from reglink.runtime import spread

WORD_BUCKETS = 1 << 17
BINS = 16
FACTORS = 8
# At most about this many labelled texts are used for fitting, chosen by a hash of the text.
SAMPLE_TEXTS = 6000
WORD = re.compile(r"\w+|[^\w\s]")


def statistics(text: str, n_chars: int | None) -> list[float]:
    """Structure of a text, each from 0 to 1."""
    words, lines, size = text.split(), text.split("\n"), max(1, len(text))
    log = lambda n: min(1.0, np.log1p(n) / 16)
    return [
        log(len(text)), log(len(words)), log(n_chars or 0), min(1.0, size / max(1, len(words)) / 16), len(set(words)) / max(1, len(words)),
        len(set(lines)) / len(lines), min(1.0, len(words) / len(lines) / 64), sum(map(str.isupper, words)) / max(1, len(words)),
        sum(map(str.isalpha, words)) / max(1, len(words)), sum(w[-1] in ".!?" for w in words) / max(1, len(words)),
        min(1.0, 8 * sum(map(text.count, "|#$%&*{}<>=_~^")) / size), min(1.0, 8 * sum(map(text.count, "0123456789")) / size),
    ]


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    text = text or ""
    words = {xxhash.xxh3_64_intdigest(w) % WORD_BUCKETS for w in set(WORD.findall(text.lower()))}
    bins = [WORD_BUCKETS + i * BINS + min(BINS - 1, int(s * BINS)) for i, s in enumerate(statistics(text, n_chars))]
    at = np.fromiter([*sorted(words), *bins], np.int64)
    return at, np.concatenate([np.full(len(words), 1 / max(1, len(words)) ** 0.5), np.full(len(bins), 0.5)])


class FactorizationMachine:
    def __init__(self, prior: float):
        size = WORD_BUCKETS + 12 * BINS
        self.bias = float(np.log(prior / (1 - prior)))
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(5).normal(0, 0.02, (size, FACTORS))

    def score(self, at: np.ndarray, x: np.ndarray) -> float:
        v = self.factors[at] * x[:, None]
        logit = self.bias + self.weights[at] @ x + 0.5 * (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 0.1, l2: float = 1e-4) -> None:
        """Adaptive gradient steps on the logistic loss."""
        seen_w, seen_v = np.full_like(self.weights, 1e-2), np.full_like(self.factors, 1e-2)
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                at, x, y = rows[i]
                error = self.score(at, x) - y
                v = self.factors[at]
                total = (v * x[:, None]).sum(axis=0)
                step_w = error * x + l2 * self.weights[at]
                step_v = error * x[:, None] * (total - v * x[:, None]) + l2 * v
                seen_w[at] += step_w**2
                seen_v[at] += step_v**2
                self.weights[at] -= rate * step_w / np.sqrt(seen_w[at])
                self.factors[at] -= rate * 0.2 * step_v / np.sqrt(seen_v[at])
                self.bias -= rate * 0.05 * error


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> FactorizationMachine:
    """Fit on a bounded sample of ``labelled(text, n_chars, quality)``."""
    rows = labelled.where("quality IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "n_chars", "quality")
    share = min(1.0, sample_texts / max(1, rows.count()))
    h = F.xxhash64("text")
    chosen = rows.withColumn("h", h).where(F.pmod("h", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["h"])
    sample = sorted((r.h, r.quality, r.text, r.n_chars) for r in chosen.toLocalIterator())
    model = FactorizationMachine((sum(y for _, y, _, _ in sample) + 1) / (len(sample) + 2))
    if len({y for _, y, _, _ in sample}) == 2:
        model.fit([(*features(t, n), y) for _, y, t, n in sample])
    else:
        model.factors[:] = 0
    return model


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` for the whole text of each row of ``docs(doc_id, text, n_chars)``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            scores = [shared.value.score(*features(t, n)) for t, n in zip(block.column("text").to_pylist(), block.column("n_chars").to_pylist())]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return spread(docs.select(F.col("doc_id").cast("long"), "text", "n_chars")).mapInArrow(run, "doc_id long, score double")
