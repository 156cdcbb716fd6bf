"""A run from raw files with gaps and errors. All records are made up for the test."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
import zipfile

import pytest

from reglink.plans import from_files
from reglink.runtime import new_location
from tests.conftest import canonical

RECORD = "<ABR><ABN status='ACT' ABNStatusFromDate='20200101'>{abn}</ABN><EntityType><EntityTypeText>Trust</EntityTypeText></EntityType><MainEntity>" \
         "<NonIndividualName><NonIndividualNameText>{name}</NonIndividualNameText></NonIndividualName><BusinessAddress><AddressDetails>" \
         "<State>NSW</State><Postcode>2000</Postcode></AddressDetails></BusinessAddress></MainEntity></ABR>"


def frame(url: str, title: str) -> str:
    head = {"HTML-Metadata": {"Head": {"Title": title}}}
    payload = json.dumps({"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": url}, "Payload-Metadata": {"HTTP-Response-Metadata": head}}})
    return f"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: {len(payload)}\r\n\r\n{payload}\r\n\r\n"


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(gzip.compress(text.encode()) if path.endswith(".gz") else text.encode())


@pytest.fixture
def raw():
    root = tempfile.mkdtemp(prefix="run-")
    names = {"10000000001": "Acme Tools", "10000000002": "Bee Cafe", "10000000003": "Sea Print"}
    with zipfile.ZipFile(os.path.join(root, "register.zip"), "w") as archive:
        for abn, name in names.items():
            archive.writestr(f"{abn}.xml", f"<Transfer>{RECORD.format(abn=abn, name=name)}<ABR><ABN>cut</ABR></Transfer>")
        archive.writestr("readme.txt", "<ABR/>")
    write(os.path.join(root, "catalog.txt"), "CC-MAIN-2025-05, CC-MAIN-2024-05\nCC-MAIN-2025-08")
    archives = {"a": [frame("http://acme.com.au/", "acme tools"), "WARC/1.0\r\nWARC-Type: metadata\r\n\r\n{\"cut\": \r\n\r\n", frame("http://bee.com.au/", "Bee Cafe")], "b": [frame("http://sea.com.au/", "SEA PRINT")]}
    for name, records in archives.items():
        write(os.path.join(root, "crawl-data/CC-MAIN-2025-05/wat", f"{name}.warc.wat.gz"), "".join(records))
    lines = [f"crawl-data/CC-MAIN-2025-05/wat/{name}.warc.wat.gz" for name in ("a", "missing")]
    write(os.path.join(root, "crawl-data/CC-MAIN-2025-05/wat.paths.gz"), "\n".join(lines) + "\n")
    # Of another year, though its archive is there.
    write(os.path.join(root, "crawl-data/CC-MAIN-2024-05/wat.paths.gz"), "crawl-data/CC-MAIN-2025-05/wat/b.warc.wat.gz\n")
    return from_files.RawFiles([root], os.path.join(root, "catalog.txt"), root)


def test_counts_and_gaps(spark, raw):
    entities = from_files.load_register(spark, raw, new_location(spark, "raw_entities"))
    assert entities.counts == {"members_parsed": 3, "members_ignored": 1, "records": 6, "records_without_abn": 3}
    pages = from_files.load_crawls(spark, raw, new_location(spark, "raw_pages"))
    assert pages.counts == {"archives_listed": 2, "archives_arrived": 1, "archives_missing": 1, "records": 3, "metadata_records": 3, "bad_records": 1, "page_rows": 2}


def test_loading_twice_changes_nothing(spark, raw):
    types = spark.createDataFrame([("Trust",)], "type_label string")
    places = {"raw_entities_location": new_location(spark, "raw_entities"), "raw_pages_location": new_location(spark, "raw_pages")}
    first = canonical(from_files.presence_from_files(spark, raw, types, prefix="files_", **places).collect())
    assert [(r[0], r[1]) for r in first] == [("10000000001", "http://acme.com.au/"), ("10000000002", "http://bee.com.au/")]
    assert canonical(from_files.presence_from_files(spark, raw, types, prefix="files_", **places).collect()) == first
    assert canonical(spark.table("files_presence_fact").collect()) == first
