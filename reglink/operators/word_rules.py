"""Labels for texts from single words: the surest word of a text decides.

For every word, the labelled texts that hold it are counted by label. A word is as sure
as the smoothed share of its commonest label. A text's own label never counts: it is
taken off the counts before the text is judged. Two labels for each word are enough for
that, since taking one off the commonest can only bring up the runner-up. The table of
words thus has one short row for each word, however many labels there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.operators.words import beside_words
from reglink.runtime import checkpointed

# Added to a word's texts, so that a word seen once is less sure than one seen often.
SMOOTHING = 1.0


def _commonest(counts: DataFrame, *keys: str) -> DataFrame:
    """``keys, total, top``: all labelled texts, and the two commonest labels as (-n, label)."""
    # min twice instead of a list: the runner-up is the least entry but for the first.
    entry = F.struct((-F.col("n")).alias("rest"), "label")
    first = counts.groupBy(*keys).agg(F.sum("n").alias("total"), F.min_by("label", entry).alias("first"))
    joined = counts.join(first, list(keys)) if keys else counts.crossJoin(F.broadcast(first))
    return joined.groupBy(*keys, "total").agg(F.min(entry).alias("best"), F.min(F.when(F.col("label") != F.col("first"), entry)).alias("second"))


def _without_own(own: Column, total: Column, best: Column, second: Column) -> Column:
    """(n, label, total) of the commonest label once the text's own label is taken off."""
    less = F.struct((-best["rest"] - 1).alias("n"), best["label"].alias("label"))
    other = F.struct((-second["rest"]).alias("n"), second["label"].alias("label"))
    runner_up = second.isNotNull() & ((other["n"] > less["n"]) | ((other["n"] == less["n"]) & (other["label"] < less["label"])))
    chosen = F.when(own.isNull() | (own != best["label"]), F.struct((-best["rest"]).alias("n"), best["label"].alias("label"))).when(runner_up, other).otherwise(less)
    return F.struct(chosen["n"].alias("n"), chosen["label"].alias("label"), (total - own.isNotNull().cast("int")).alias("total"))


def predicted_labels(texts: DataFrame) -> DataFrame:
    """``id, label`` for each row of ``texts(id, words, own)``, where ``own`` is the known label or null.

    Texts without a telling word get the commonest label. With fewer than two labelled
    texts there is nothing to learn from, and all labels are null.
    """
    known = texts.where("own IS NOT NULL")
    overall = _commonest(known.groupBy(F.col("own").alias("label")).agg(F.count(F.lit(1)).alias("n"))).first()
    if overall is None or overall.total < 2:
        return texts.select("id", F.lit(None).cast("string").alias("label"))
    held = texts.select("id", "own", F.explode("words").alias("word"))
    counts = held.where("own IS NOT NULL").groupBy("word", F.col("own").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    rules = checkpointed(_commonest(counts, "word").withColumnRenamed("total", "n"))
    judged = beside_words(held, rules, overall.total).select("id", "word", _without_own(F.col("own"), F.col("n"), F.col("best"), F.col("second")).alias("r")).where("r.n > 0")
    sureness = F.col("r.n") / (F.col("r.total") + SMOOTHING)
    best = judged.groupBy("id").agg(F.min(F.struct((-sureness).alias("rest"), (-F.col("r.n")).alias("fewer"), F.col("r.label").alias("label"))).alias("best"))

    def literal(entry) -> Column:
        return F.struct(F.lit(entry.rest).cast("long").alias("rest"), F.lit(entry.label).alias("label")) if entry else F.lit(None).cast("struct<rest: long, label: string>")

    usual = _without_own(F.col("own"), F.lit(overall.total), literal(overall.best), literal(overall.second))["label"]
    return texts.select("id", "own").join(best, "id", "left").select("id", F.coalesce("best.label", usual).alias("label"))
