"""Language identification by multinomial logistic regression on character n-grams.

Texts become hashed counts of one- to three-character sequences (lower-cased, anything
but letters as one space), weighted by TF-IDF and scaled to unit length. Weights are
learnt by follow-the-regularised-leader with elastic-net penalties, which leaves most of
them zero. A temperature fitted on samples kept apart then calibrates the probabilities.

Null texts and texts without letters are ``und`` with score 0. With no labelled text at
all, every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reglink.llm.batches import mixed, text_blocks
from reglink.runtime import spread

BUCKETS = 1 << 16
# At most this many labelled texts per language are used for fitting, chosen by a hash of the text.
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
PART_CHARS = 1 << 18
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the text's character n-grams."""
    clean = f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(clean.encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    # In parts that overlap by two characters, so that a very long text needs little memory.
    for start in range(0, len(codes), PART_CHARS):
        part = codes[start : start + PART_CHARS + 2].astype(np.uint64)
        gram = np.zeros(len(part), np.uint64)
        for n in range(3):
            gram = gram[: len(part) - n] * np.uint64(1 << 21) + part[n:]
            counts += np.bincount((mixed(gram[:PART_CHARS] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        at, counts = ngram_counts(text)
        values = (1 + np.log(counts)) * self.idf[at]
        return at, values / max(np.linalg.norm(values), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        at, values = self.features(text)
        return softmax(values @ self.weights[at] / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def fit(texts: list[str], labels: list[str], epochs: int = 3, rate: float = 0.5, l1: float = 1e-3, l2: float = 1e-3) -> LanguageModel:
    """Fit on labelled texts; every fifth one only sets the temperature."""
    languages = sorted(set(labels))
    seen = np.zeros(BUCKETS)
    for text in texts:
        seen[ngram_counts(text)[0]] += 1
    model = LanguageModel(languages, np.log((1 + len(texts)) / (1 + seen)) + 1, np.zeros((BUCKETS, len(languages))))
    rows = [(*model.features(t), languages.index(y)) for t, y in zip(texts, labels)]
    kept, apart = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for at, values, y in kept:
            w = model.weights[at]
            error = softmax(values @ w)
            error[y] -= 1
            gradient = values[:, None] * error
            total = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(n[at])) / rate * w
            n[at] = total
            model.weights[at] = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((1 + np.sqrt(total)) / rate + l2)
    logits = [(values @ model.weights[at], y) for at, values, y in apart]
    losses = {t: -sum(np.log(softmax(x / t)[y] + 1e-12) for x, y in logits) for t in np.geomspace(0.05, 5, 40)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a bounded sample of ``labelled(text, lang)``: the least text hashes of each language."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    hashed = rows.select("lang", F.xxhash64("text").alias("h")).distinct()
    # Bounded per language by a threshold on the hash, so that no language is sorted in one task.
    share = hashed.groupBy("lang").count().select("lang", F.least(F.lit(1.0), 1.2 * per_language / F.col("count")).alias("share"))
    chosen = rows.withColumn("h", F.xxhash64("text")).join(F.broadcast(share), "lang").where(
        F.pmod(F.col("h"), F.lit(1_000_003)) < F.col("share") * 1_000_003).dropDuplicates(["lang", "h"])
    sample = sorted((r.h, r.text, r.lang) for r in chosen.select("h", "text", "lang").toLocalIterator() if LETTER.search(r.text))
    return fit([t for _, t, _ in sample], [y for _, _, y in sample]) if sample else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole ``text`` of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in text_blocks(batches, "text"):
            found = []
            for text in block.column("text").to_pylist():
                if model is None or not text or not LETTER.search(text):
                    found.append((UNKNOWN, 0.0))
                    continue
                p = model.probabilities(text)
                found.append((model.languages[int(p.argmax())], float(p.max())))
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *columns], [*kept, "lang_pred", "score"])

    rows = docs.select(*kept)
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return spread(rows).mapInArrow(run, schema)
