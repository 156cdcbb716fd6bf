"""Connected components and cluster reports against a union-find reference."""

from __future__ import annotations

import random

from reglink.operators.components import connected_components, with_component_size
from reglink.plans import models, resolution


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}


def test_random_graph_with_long_chain(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randint(0, 300):03d}", f"n{rng.randint(0, 300):03d}") for _ in range(200)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(150)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in with_component_size(connected_components(df)).collect()}
    assert got == union_find(edges)


def test_match_components_matches_union_find(spark, sf001):
    fuzzy = models.likely_company_dimension(spark, sf001).collect()
    edges = {("E" + r.abn, "P" + r.url.strip(" ").lower() + "\t" + r.company_name.lower()) for r in fuzzy}
    want = {(n[0], n[1:]): (c[1:], s) for n, (c, s) in union_find(edges).items()}
    got = {(("E" if r.node_type == "entity" else "P"), r.node_key): (r.component, r.size)
           for r in resolution.match_components(spark, sf001).collect()}
    assert got == want


def test_entity_clusters_matches_union_find(spark, odd):
    pairs = models.registered_near_duplicates(spark, odd).collect()
    want = union_find({(r.abn_a, r.abn_b) for r in pairs})
    got = {r.abn: (r.cluster, r.cluster_size) for r in resolution.entity_clusters(spark, odd).collect()}
    assert got == want


def test_entity_clusters_ignore_an_abn_alone_with_near_names(spark, tmp_path):
    from reglink.schemas import KNOWN_ENTITY_TYPES, RAW_ENTITIES

    # Made-up register rows: one ABN holds two near names; two ABNs share another name.
    base = ["Fixed Trust", "ACT", "", "2000", "NSW", "20100115", None]
    rows = [("51000000001", "Acme Pty Ltd", *base), ("51000000001", "Acme Pty Ltd.", *base),
            ("51000000002", "Zeta Holdings", *base), ("51000000003", "ZETA HOLDINGS", *base),
            ("51000000004", "Zeta Holding", *base)]
    spark.createDataFrame(rows, RAW_ENTITIES).write.parquet(str(tmp_path / "register_entities.parquet"))
    spark.createDataFrame([("Fixed Trust",)], KNOWN_ENTITY_TYPES).write.parquet(
        str(tmp_path / "known_entity_types.parquet"))
    got = {r.abn: (r.cluster, r.cluster_size) for r in resolution.entity_clusters(spark, str(tmp_path)).collect()}
    pairs = models.registered_near_duplicates(spark, str(tmp_path)).collect()
    assert got == union_find({(r.abn_a, r.abn_b) for r in pairs})
    assert got == {a: ("51000000002", 3) for a in ("51000000002", "51000000003", "51000000004")}
