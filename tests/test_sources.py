"""Register XML and WAT extraction: brute-force readings and hand-made edge cases."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest

from reglink.schemas import REGISTER_FILES


def _text(abr, path):
    return (abr.findtext(path) or "").strip()


def python_extract(rows):
    """Read the members with the standard library, as an independent brute-force reading."""
    out = []
    for archive, member, _, body in rows:
        if not member.endswith(".xml"):
            continue
        root = ET.fromstring(body.encode("utf-8"))
        for i, abr in enumerate(root.iter("ABR")):
            abn = abr.find("ABN")
            attr = (lambda k: (abn.get(k) or "").strip()) if abn is not None else (lambda k: "")
            out.append((
                archive, member, i, _text(abr, "ABN"),
                _text(abr, "MainEntity/NonIndividualName/NonIndividualNameText"),
                _text(abr, "EntityType/EntityTypeText"), attr("status"), "",
                _text(abr, "MainEntity/BusinessAddress/AddressDetails/Postcode"),
                _text(abr, "MainEntity/BusinessAddress/AddressDetails/State"),
                attr("ABNStatusFromDate"),
            ))
    return out


def make_files(spark, members):
    rows = [("a.zip", name, None, body) for name, body in members]
    return spark.createDataFrame(rows, REGISTER_FILES)


def frame(headers: dict, payload: str) -> str:
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.0\r\n{head}\r\n{payload}\r\n\r\n"


def meta(url, title=None, metas=None, html=True):
    import json

    head = {}
    if title is not None:
        head["Title"] = title
    if metas is not None:
        head["Metas"] = metas
    response = {"HTML-Metadata": {"Head": head}} if html else {"Headers": {}}
    doc = {"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": url},
                        "Payload-Metadata": {"HTTP-Response-Metadata": response}}}
    body = json.dumps(doc)
    return frame({"WARC-Type": "metadata", "WARC-Target-URI": url, "WARC-Date": "2025-08-17T15:20:21Z",
                  "Content-Length": len(body.encode())}, body)


def test_crawl_week_start_is_the_iso_monday(spark):
    from reglink.plans.crawl import crawl_week_start

    ids = ["CC-MAIN-2025-01", "CC-MAIN-2025-33", "CC-MAIN-2026-01", "CC-MAIN-2020-53"]
    df = spark.createDataFrame([(i,) for i in ids], "crawl_id string")
    got = [r.d.isoformat() for r in df.select(crawl_week_start(df.crawl_id).alias("d")).collect()]
    assert got == ["2024-12-30", "2025-08-11", "2025-12-29", "2020-12-28"]
