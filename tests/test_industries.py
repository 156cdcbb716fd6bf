"""Predicted industries: learnt from other pages only, and good enough to use."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from reglink.operators.word_rules import SMOOTHING, predicted_labels
from reglink.plans.industries import predict_industry
from tests.conftest import tables_dir

SCHEMA = "id long, words array<string>, own string"


def plain_label(texts: list[tuple], i: int) -> str:
    """The label of text i by counting all other texts."""
    others = [t for t in texts if t[0] != texts[i][0] and t[2] is not None]
    rules = []
    for word in texts[i][1]:
        held = Counter(own for _, words, own in others if word in words)
        if held:
            n, label = min((-n, label) for label, n in held.items())
            rules.append((n / (sum(held.values()) + SMOOTHING), n, label))
    return min(rules)[2] if rules else min((-n, label) for label, n in Counter(o for *_, o in others).items())[1]


def test_own_label_has_no_part(spark):
    rng = random.Random(1)
    words = ["ltd", "home", "tools", "cafe", "tax", "x1", "x2", "x3"]
    texts = [(i, sorted({rng.choice(words) for _ in range(rng.randrange(4))}), rng.choice(["bakery", "legal", "motors", None])) for i in range(120)]
    texts.append((120, ["seen once"], "only here"))
    got = {r.id: r.label for r in predicted_labels(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert got == {t[0]: plain_label(texts, i) for i, t in enumerate(texts)}
    changed = [(i, w, "legal" if i == 7 else own) for i, w, own in texts]
    assert predicted_labels(spark.createDataFrame(changed, SCHEMA)).where("id = 7").first().label == got[7]


def test_too_little_to_learn_from(spark):
    for texts in ([], [(1, ["a"], None)], [(1, ["a"], "x"), (2, ["a"], None)]):
        got = predicted_labels(spark.createDataFrame(texts, SCHEMA)).collect()
        assert [r.label for r in got] == [None] * len(texts)
    two = predicted_labels(spark.createDataFrame([(1, ["a"], "x"), (2, ["a"], "y"), (3, [], None)], SCHEMA)).collect()
    assert {r.id: r.label for r in two} == {1: "y", 2: "x", 3: "x"}


def test_most_declared_industries_are_found(spark):
    found = predict_industry(spark, tables_dir("sf0.1"))
    assert found.where("predicted_industry IS NULL").count() == 0
    right, known = found.where("declared_industry IS NOT NULL").agg(F.count_if(F.col("declared_industry") == F.col("predicted_industry")), F.count(F.lit(1))).first()
    assert known >= 800 and right >= known / 2
