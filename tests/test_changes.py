"""Changes between crawls and between register deliveries, against plain Python."""

from __future__ import annotations

import datetime as dt
import re

from reglink.operators.staging import valid_entities
from reglink.plans.changes import DELTA_FIELDS, presence_differences, register_delta, register_differences


def test_presence_over_an_empty_crawl(spark):
    present = {"C-01": {"1", "2"}, "C-02": set(), "C-03": {"2", "3"}, "C-04": {"2"}}
    rows = [(c, a) for c, abns in present.items() for a in abns] * 2
    got = presence_differences(spark.createDataFrame(rows, "crawl_id string, abn string"), spark.createDataFrame([(c,) for c in present], "crawl_id string")).collect()
    assert len(got) == len({(r.crawl_id, r.abn) for r in got}) == 7
    now: set[str] = set()
    for crawl, abns in present.items():
        now |= {r.abn for r in got if r.crawl_id == crawl and r.change == "gained"}
        now -= {r.abn for r in got if r.crawl_id == crawl and r.change == "lost"}
        assert now == abns


def compared(row, field: str) -> str:
    value = (row[field] or "").strip(" ")
    if field != "entity_start_date":
        return value.lower()
    digits = value.replace("-", "") if re.fullmatch(r"\d{4}-\d\d-\d\d|\d{8}", value) else ""
    return str(dt.datetime.strptime(digits, "%Y%m%d").date()) if digits else ""


def plain_delta(delivery, record) -> dict[str, tuple[str, list[str]]]:
    known: dict[str, dict[str, set]] = {}
    for r in record:
        for f in DELTA_FIELDS:
            known.setdefault(r.abn, {}).setdefault(f, set()).add(compared(r, f))
    found = {}
    for abn in {r.abn for r in delivery}:
        new = [f for f in DELTA_FIELDS if any(compared(r, f) and compared(r, f) not in known.get(abn, {}).get(f, ()) for r in delivery if r.abn == abn)]
        found[abn] = ("new", []) if abn not in known else ("changed" if new else "unchanged", new)
    return found


def test_values_are_compared_loosely(spark):
    schema = "abn string, " + ", ".join(f"{f} string" for f in DELTA_FIELDS)
    record = [("1", "Acme", "Trust", "ACT", "0800", "NT", "2020-01-31"), ("2", "Bee", "Trust", "ACT", "2000", None, "20200101"), ("9", "Gone", "", "ACT", "2000", "", "20200101")]
    delivery = [("1", " ACME ", "", "ACT", "0800", None, "20200131"), ("2", "Bee", "Company", "CAN", "2000", "NSW", "20200101"),
                ("2", "Bee", "Trust", "ACT", "2000", "", "20200102"), ("3", "Sea", "", "ACT", "3000", "", "20200101")]
    got = register_differences(spark.createDataFrame(delivery, schema), spark.createDataFrame(record, schema)).collect()
    assert {r.abn: (r.change, r.changed_fields) for r in got} == {
        "1": ("unchanged", []), "2": ("changed", ["entity_type", "entity_status", "entity_state", "entity_start_date"]), "3": ("new", [])}
