"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns give base spans, which are always reported. Loose generators propose
more, overlapping spans (numbers with letters or odd separators, spelled-out addresses).
Gradient-boosted trees judge each proposal by its format and its surroundings; a
threshold per kind, set for a target precision on samples kept apart, selects
the spans that join the base ones where they overlap none of them.

The trees learn from the texts themselves. Strict matches, as they stand and rewritten
into loose forms in their own surroundings, are positive; cards and IP addresses made invalid are negative.
Other proposals that overlap no strict match may be either: those that a first model
scores like the positive ones are left out, the rest are negative. A kind without any
strict match in the sample gets no further spans. Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.batches import text_blocks
from reglink.runtime import spread

KINDS = ("email", "ip", "card", "phone")
# Runs are taken whole and begun at their start only, so that long ones need linear time.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
STRICT = {
    "email": re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL}"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
REST_OF_RUN = re.compile(EMAIL)
LOOSE = {
    "email": re.compile(r"[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,2}[0-9]{3,5}){3}(?![0-9])"),
    "phone": re.compile(r"(?<![\w+])(?:\+|00|\()?[0-9](?:[ ()./-]{0,2}[0-9]){7,14}(?![0-9])"),
}
CUES = {
    "email": re.compile(r"mail|contact|write|@", re.I), "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I), "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
}
# At most about this many texts are used for fitting, chosen by a hash of the text.
SAMPLE_TEXTS = 4000
TARGET_PRECISION = 0.98
# An unconfirmed proposal is doubtful if it scores above this share of the positive ones kept apart.
DOUBTFUL_SHARE = 0.05
LOOSE_FORMS = 4


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def strict_matches(kind: str, text: str) -> Iterator[re.Match]:
    """Leftmost matches of a kind's strict pattern, none overlapping."""
    if kind != "email":
        yield from STRICT[kind].finditer(text)
        return
    found = STRICT[kind].search(text)
    while found:
        yield found
        # The rest of a run that a match ended in may be the start of the next address.
        found = REST_OF_RUN.match(text, found.end()) or STRICT[kind].search(text, found.end())


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every strict match that passes its check."""
    kinds = [k for k in range(4) if (k != 0 or "@" in text) and (k != 3 or "+" in text)]
    return [(k, m.start(), m.end()) for k in kinds for m in strict_matches(KINDS[k], text) if valid(KINDS[k], m[0])]


def proposals(text: str) -> list[tuple[int, int, int]]:
    kinds = [k for k in range(4) if k or "@" in text or "at)" in text or "at]" in text]
    return [(k, m.start(), m.end()) for k in kinds for m in LOOSE[KINDS[k]].finditer(text)]


def features(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format and surroundings of a proposed span."""
    kind, start, end = span
    inner, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 15]
    digits = re.sub("[^0-9]", "", inner)
    parts = [int(p) for p in re.findall("[0-9]{1,9}", inner)]
    return [
        kind, len(inner), len(digits), inner.count(" "), inner.count("."), inner.count("-"), inner.startswith("+"), "@" in inner,
        bool(digits) and luhn(digits), max(parts, default=0), len(parts), bool(CUES[KINDS[kind]].search(before)),
        before[-1:].isalnum(), after[:1].isalnum(), sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
    ]


class BoostedTrees:
    """Gradient boosting of depth-two trees for the logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3):
        self.prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.trees, score = [], np.full(len(y), self.prior)
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 12)[:-1])) for column in x.T]
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), cuts, 2)
            self.trees.append(tree)
            score += rate * self._apply(tree, x)
        self.rate = rate

    def _grow(self, x, gradient, weight, cuts, depth):
        def gain(g, w):
            return g**2 / (w + 1)

        if depth and len(x) > 1:
            g, w, splits = gradient.sum(), weight.sum(), []
            for f, at in enumerate(cuts):
                below = (x[:, f, None] <= at).astype(float)
                low, mass = gradient @ below, weight @ below
                splits += zip(gain(low, mass) + gain(g - low, w - mass), [f] * len(at), at)
            best, f, c = max(splits)
            left = x[:, f] <= c
            if best > gain(g, w) + 1e-9 and 0 < left.sum() < len(x):
                return f, c, *(self._grow(x[s], gradient[s], weight[s], cuts, depth - 1) for s in (left, ~left))
        return float(gradient.sum() / (weight.sum() + 1))

    def _apply(self, tree, x):
        if isinstance(tree, float):
            return np.full(len(x), tree)
        f, c, low, high = tree
        return np.where(x[:, f] <= c, self._apply(low, x), self._apply(high, x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.prior - self.rate * sum(self._apply(t, x) for t in self.trees)))


def loose_forms(kind: str, match: str) -> list[str]:
    """A strict match in forms that the strict pattern misses."""
    parts = re.findall("[0-9]+", match)
    if kind == "email":
        name, host = match.split("@")
        return [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host}", f"{name} @ {host}"]
    if kind == "ip":
        return [" . ".join(parts), ",".join(parts), ". ".join(parts)]
    if kind == "card":
        fours = re.findall("[0-9]{1,4}", "".join(parts))
        return ["/".join(fours), ".".join(fours), "_".join(fours)]
    # A number right behind a phone number makes the strict pattern take both as one.
    return [match[1:], "00" + match[1:], ".".join(parts), f"{match} {'1' * 16}"]


def invalid_form(kind: str, match: str) -> str:
    """A card with a wrong check digit or an IP address with a part over 255; other kinds stay."""
    if kind == "card":
        return match[:-1] + str((int(match[-1]) + 1) % 10)
    return re.sub("^[0-9]+", lambda m: str(300 + int(m[0])), match) if kind == "ip" else match


def rewritten(text: str, spans: list[tuple[int, int, int]], form) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with ``form(kind, match)`` in place of each span, and where these are; overlapping spans keep the first."""
    parts, places, end, size = [], [], 0, 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= end:
            new = form(KINDS[kind], text[start:stop])
            size += start - end
            places.append((kind, size, size + len(new)))
            parts += [text[end:start], new]
            size, end = size + len(new), stop
    return "".join([*parts, text[end:]]), places


def unconfirmed(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Proposals that overlap no base span."""
    return [p for p in proposals(text) if not any(p[1] < e and s < p[2] for _, s, e in base)]


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Features of proposals with 1 for personal data, 0 for other text and -1 where that is unknown."""
    spans = base_spans(text)
    for p in proposals(text):
        if any(p[0] == k and p[1] < e and s < p[2] for k, s, e in spans):
            yield features(text, p), 1
    for p in unconfirmed(text, spans):
        yield features(text, p), -1
    forms = [(lambda kind, match, n=n: (f := loose_forms(kind, match))[n % len(f)], 1) for n in range(LOOSE_FORMS)]
    for form, label in [*forms, (invalid_form, 0)] if spans else []:
        new, places = rewritten(text, spans, form)
        for p in unconfirmed(new, base_spans(new)):
            if any(p[0] == k and p[1] < e and s < p[2] for k, s, e in places):
                yield features(new, p), label


def fit(texts: list[str]) -> tuple[BoostedTrees, list[float]] | None:
    """Trees and the threshold of each kind; None where the texts hold too little to learn from."""
    found = [(x, y, i % 4 == 0) for i, text in enumerate(texts) for x, y in examples(text)]
    if not found:
        return None
    x, y, apart = (np.array(c, kind) for c, kind in zip(zip(*found), (float, int, bool)))
    if not (y[apart] == 1).any() or not (y[~apart] == 1).any():
        return None
    score, known = BoostedTrees(x[~apart], y[~apart] == 1).predict(x), np.ones(len(y), bool)
    for kind in range(4):
        mine = x[:, 0] == kind
        if (true := score[mine & apart & (y == 1)]).size:
            known &= ~(mine & (y == -1) & (score >= np.quantile(true, DOUBTFUL_SHARE)))
    x, y, apart = x[known], y[known] == 1, apart[known]
    model = BoostedTrees(x[~apart], y[~apart])
    p, thresholds = model.predict(x[apart]), []
    for kind in range(4):
        mine = x[apart][:, 0] == kind
        order = np.argsort(-p[mine])
        right = np.cumsum(y[apart][mine][order]) / np.arange(1, mine.sum() + 1)
        good = np.flatnonzero(right >= TARGET_PRECISION)
        thresholds.append(max(0.5, float(p[mine][order][good[-1]])) if len(good) else 2.0)
    return model, thresholds


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS):
    """Fit on a bounded sample of ``docs(text)`` that hold a digit or an at sign."""
    rows = docs.select("text", F.xxhash64("text").alias("h")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, sample_texts / max(1, rows.count()))
    chosen = rows.where(F.pmod("h", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["h"])
    return fit([t for _, t in sorted((r.h, r.text) for r in chosen.toLocalIterator())])


def find_spans(text: str, model) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Base spans, and base plus selected spans, both by kind and start."""
    base = base_spans(text)
    more = unconfirmed(text, base) if model else []
    chosen = list(base)
    if more:
        scores = model[0].predict(np.array([features(text, p) for p in more], float))
        for score, span in sorted(zip(scores, more), key=lambda c: (-c[0], c[1])):
            if score >= model[1][span[0]] and not any(span[1] < e and s < span[2] for _, s, e in chosen[len(base):]):
                chosen.append(span)
    return sorted(base), sorted(chosen)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one mark."""
    parts, end = [], 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def _mapped(docs: DataFrame, model, schema, run_block) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield run_block(block, [find_spans(t or "", shared.value) for t in block.column("text").to_pylist()])

    return spread(docs).mapInArrow(run, schema)


def detect(docs: DataFrame, model) -> DataFrame:
    """Counts of base spans per kind, their digest and all spans for each row of ``docs(doc_id, text)``."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def rows(block: pa.RecordBatch, found: list) -> pa.RecordBatch:
        counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(4)]
        digests = pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found], pa.string())
        return pa.RecordBatch.from_arrays([block.column("doc_id"), *counts, digests, pa.array([joined(s) for _, s in found], pa.string())], names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return _mapped(docs.select(F.col("doc_id").cast("long"), "text"), model, schema, rows)


def redact(docs: DataFrame, model) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind; null texts stay null."""
    def rows(block: pa.RecordBatch, found: list) -> pa.RecordBatch:
        texts = [t and redacted(t, s) for t, (_, s) in zip(block.column("text").to_pylist(), found)]
        return block.set_column(block.schema.get_field_index("text"), "text", pa.array(texts, block.schema.field("text").type))

    return _mapped(docs, model, docs.schema, rows)
