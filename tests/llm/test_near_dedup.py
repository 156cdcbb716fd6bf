"""Near-duplicate components against a brute-force comparison of shingle sets."""

import random

from reglink.llm.near_dedup import near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and 100 * len(a & b) >= 75 * len(a | b):
                lo, hi = sorted((find(i), find(j)))
                parent[hi] = lo
    return {(i, len(s), find(i), find(i) == i) for i, s in sets}


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "é five Words", "É five words"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([4, 5, 30, 200, 3000]))]
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(6):  # a chain of copies, each with one more change
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append("  ".join(base))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, node string")
    got = {tuple(r)[:4] for r in near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_large_group_just_under_the_threshold(spark):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(300):  # variants of one text, most of them too far from it and from each other to be linked
        text = list(base)
        for _ in range(rng.choice([3, 5, 6, 7])):
            text[rng.randrange(len(text))] = f"v{rng.randrange(40)}"
        texts += [" ".join(text[rng.randrange(12) :])]
    for text in texts[:40]:  # neighbours of variants, which the group's centre may not reach
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    got = {tuple(r)[:4] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
