"""The business directory and the spelling of domains, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

import pytest
from reglink.plans import inputs, models
from reglink.plans.changes import versions
from reglink.plans.directory import business_directory
from reglink.schemas import ENTITY_TEXT_COLUMNS, RAW_ENTITIES
from tests.conftest import tables_dir


def delivered(files):
    """Each record of the XML members: eight texts, the member's time and its trading names."""
    for f in files:
        if not f.member.endswith(".xml"):
            continue
        for e in ET.fromstring(f.body.encode()).iter("ABR"):
            def text(path):
                found = e.find(path)
                return (found.text or "").strip() if found is not None else ""

            abn = e.find("ABN")
            status, start = ((abn.get(a) or "").strip() if abn is not None else "" for a in ("status", "ABNStatusFromDate"))
            address = "MainEntity/BusinessAddress/AddressDetails/"
            row = (text("ABN"), text("MainEntity/NonIndividualName/NonIndividualNameText"), text("EntityType/EntityTypeText"),
                   status, "", text(address + "Postcode"), text(address + "State"), start)
            names = {(n.text or "").strip() for n in e.findall("OtherEntity/NonIndividualName/NonIndividualNameText")} - {""}
            yield row, f.modified_at, names


def is_valid(row) -> bool:
    abn, name, _, status, _, postcode, _, start = row
    try:
        date = dt.datetime.strptime(start.replace("-", ""), "%Y%m%d") if re.fullmatch(r"\d{8}|\d{4}-\d\d-\d\d", start or "") else None
    except ValueError:
        date = None
    return bool(re.fullmatch("[0-9]{11}", abn or "") and (name or "").strip(" ") and status in ("ACT", "CAN")
                and len(postcode or "") == 4 and date and date <= dt.datetime(2025, 6, 1))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_directory_equals_plain_python(spark, scale):
    tables = tables_dir(scale)
    dated = [(tuple(r)[:8], r.ingested_at) for r in inputs.raw_entities(spark, tables).select(*ENTITY_TEXT_COLUMNS, "ingested_at").collect()]
    trading: dict[str, set] = {}
    for row, at, names in delivered(inputs.register_files(spark, tables).collect()):
        dated.append((row, at))
        trading.setdefault(row[0], set()).update(names)
    titled: dict[str, set] = {}
    for p in models.staged_page_rows(spark, tables).collect():
        titled.setdefault(p.company_name_normalized, set()).add(p.url_normalized)
    of_abn: dict[str, list] = {}
    for row, at in dated:
        if is_valid(row):
            of_abn.setdefault(row[0], []).append((at or dt.datetime.min, row))
    expected = {}
    for abn, rows in of_abn.items():
        latest = max(at for at, _ in rows)
        _, name, kind, status, _, postcode, state, start = min((r for at, r in rows if at == latest), key=lambda r: [(v is None, v or "") for v in r])
        names = {r[1] for _, r in rows} | trading.get(abn, set())
        urls = set().union(*(titled.get(n.strip(" ").lower(), set()) for n in names))
        clean = [v if v is None else v.strip(" ") for v in (name, kind, state)]
        expected[abn] = (clean[0], clean[1] and clean[1].lower(), status, postcode, clean[2], start, sorted(trading.get(abn, ())), sorted(urls))
    got = business_directory(spark, tables).collect()
    assert len(got) == len(expected)
    assert {r.abn: tuple(r)[1:] for r in got} == expected
    assert any(r.trading_names for r in got) and any(r.urls for r in got)


def test_of_one_date_the_least_row_with_nulls_last_is_current(spark):
    from reglink.plans.directory import current_details

    at = dt.datetime(2025, 4, 1)
    rows = [("1", "B", None, "ACT", "", "2000", "NSW", "20200101", at), ("1", "B", "x", "ACT", "", "2000", None, "20200101", at),
            ("1", "A", "x", "ACT", "", "2000", "NSW", "20200101", None)]
    assert [tuple(r) for r in current_details(spark.createDataFrame(rows, RAW_ENTITIES)).collect()] == [("1", "B", "x", "ACT", "2000", None, "20200101")]


def test_versions_return_and_ignore_padding(spark):
    loads = [None, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 8), dt.datetime(2025, 3, 15)]
    rows = [("1", name, "t", "ACT", "", "2000", "NSW", start, at)
            for name, start, at in zip(["Acme", " ACME ", "Bolt", "Acme"], ["20200101", "2020-01-01", "20200101", "20200101"], loads)]
    got = versions(spark.createDataFrame(rows * 2, RAW_ENTITIES)).orderBy("version").collect()
    assert [(r.version, r.entity_name, r.valid_from, r.valid_to) for r in got] == [
        (1, "Acme", None, loads[2]), (2, "Bolt", loads[2], loads[3]), (3, "Acme", loads[3], None)]
