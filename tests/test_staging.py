"""Staging rules, survivors and numbering on hand-made rows, and properties on the tables."""

from __future__ import annotations

from reglink.operators import staging
from reglink.plans import inputs
from reglink.schemas import RAW_ENTITIES, RAW_PAGES
from tests.conftest import canonical

AS_OF = "2025-06-01 00:00:00"
GOOD = ["51000000001", "Acme Pty Ltd", "Fixed Trust", "ACT", "", "0800", "NT", "20100115", None]


def entities(spark, *changes):
    rows = []
    for change in changes:
        row = list(GOOD)
        for i, v in change.items():
            row[RAW_ENTITIES.names.index(i)] = v
        rows.append(tuple(row))
    return spark.createDataFrame(rows, RAW_ENTITIES)


def vocab(spark):
    return spark.createDataFrame([("Australian Private Company",), ("Fixed Trust",)], "type_label string")


def staged_values(spark, column, values, out="abn"):
    raw = entities(spark, *[{column: v, "abn": f"510000000{i:02d}"} for i, v in enumerate(values)])
    rows = staging.staged_entity_rows(raw, vocab(spark), AS_OF).collect()
    kept = {r.abn for r in rows}
    return [f"510000000{i:02d}" in kept for i in range(len(values))]


def test_abn_rule(spark):
    raw = entities(spark, {}, {"abn": "5100000000"}, {"abn": "510000000011"}, {"abn": "5100 000001"},
                   {"abn": "51000000001\n"}, {"abn": None})
    assert staging.staged_entity_rows(raw, vocab(spark), AS_OF).count() == 1


def test_name_status_postcode_and_date_rules(spark):
    assert staged_values(spark, "entity_name", ["", "   ", None, "\t", "x"]) == [False, False, False, True, True]
    assert staged_values(spark, "entity_status", ["CAN", "act", "SUS", None, "ACT"]) == [True, False, False, False, True]
    assert staged_values(spark, "entity_postcode", ["0800", "ABCD", "800", "", None]) == [True, True, False, False, False]
    assert staged_values(spark, "entity_start_date",
                         ["20250601", "2010-01-15", "20250602", "20200230", "", None]) == [
        True, True, False, False, False, False]


def test_needs_verification(spark):
    raw = entities(spark, *[{"entity_type": t, "abn": f"510000000{i:02d}"}
                            for i, t in enumerate(["Fixed Trust", "Unlisted Kind", "", None, "  fixed trust "])])
    got = {r.abn: r.needs_verification for r in staging.staged_entity_rows(raw, vocab(spark), AS_OF).collect()}
    assert [got[f"510000000{i:02d}"] for i in range(5)] == [False, True, True, False, False]


def test_survivor_is_least_row_and_names_are_trimmed(spark):
    raw = entities(spark, {"entity_name": "Acme Pty Ltd"}, {"entity_name": "ACME PTY LTD "},
                   {"entity_name": "Acme Pty Ltd", "entity_state": None})
    rows = staging.entity_output(staging.staged_entity_rows(raw, vocab(spark), AS_OF)).collect()
    assert [(r.entity_name, r.entity_state) for r in rows] == [("ACME PTY LTD", "NT")]


def test_page_rules_and_survivor(spark):
    # Made-up pages for the test.
    pages = [
        ("HTTPS://ACME.COM.AU/", "a", None), ("http://localhost/a.html", "b", ""), ("http:///a.b", "c", None),
        ("ftp://a.com.au/", "d", None), ("http://localhost/", "e", None), (" https://a.com.au/", "f", None),
        (None, "g", None), ("https://" + "a" * 250 + ".au/", "h", None), ("https://" + "a" * 251 + ".au/", "i", None),
        ("https://a.com.au:8080/", "j", None), ("https://a_b.com.au/", "k", None), ("https://a.com.au?x=1", "l", None),
        ("https://m.com.au/", "m", "Hand-made tools"), ("https://n.com.au/", "n", "Tools, parts"),
        ("https://o.com.au/", "o", "Café"), ("https://p.com.au/About", " P ", None), ("https://p.com.au/about", "p", None),
    ]
    raw = spark.createDataFrame([(u, n, i, None) for u, n, i in pages], RAW_PAGES)
    got = sorted((r.url, r.company_name) for r in staging.staged_page_rows(raw, AS_OF).collect())
    assert got == sorted([
        ("HTTPS://ACME.COM.AU/", "a"), ("http://localhost/a.html", "b"), ("http:///a.b", "c"),
        ("https://" + "a" * 250 + ".au/", "h"), ("https://m.com.au/", "m"), ("https://p.com.au/About", "P"),
    ])


def test_staging_ignores_repeats_and_partitioning(spark, sf001):
    raw = inputs.raw_entities(spark, sf001)
    types = inputs.known_types(spark, sf001)
    once = canonical(staging.stage_entities(raw, types, AS_OF).collect())
    twice = canonical(staging.stage_entities(raw.unionByName(raw).repartition(13), types, AS_OF).collect())
    assert once == twice


def test_staged_tables_have_no_python_udf_or_global_window(spark, sf001):
    raw = inputs.raw_entities(spark, sf001)
    plan = staging.staged_entity_rows(raw, inputs.known_types(spark, sf001), AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_unfolded_vocabulary_flags_every_typed_row(spark):
    raw = entities(spark, *[{"entity_type": t, "abn": f"510000000{i:02d}"}
                            for i, t in enumerate(["Fixed Trust", "Unlisted Kind", None])])
    rows = staging.staged_entity_rows(raw, vocab(spark), AS_OF, fold_vocabulary=False).collect()
    got = {r.abn: r.needs_verification for r in rows}
    assert [got[f"510000000{i:02d}"] for i in range(3)] == [True, True, False]
