"""File readers and the JDBC sink reproduce the landed tables exactly (round trips)."""

from __future__ import annotations

import gzip
import os
import tempfile
import zipfile

from reglink.schemas import RAW_ENTITIES
from reglink.sinks.jdbc import read_jdbc, write_jdbc
from reglink.sources import files
from reglink.sources.tables import read_table
from tests.conftest import canonical, tables_dir


def test_wat_archives_round_trip(spark, monkeypatch):
    table = read_table(spark, tables_dir("sf0.1"), "wat_records").dropDuplicates(["wat_path", "record_no"])
    root = tempfile.mkdtemp(prefix="run-")
    paths = []
    for wat_path in sorted({r.wat_path for r in table.select("wat_path").collect()}):
        records = [r.record for r in table.where(table.wat_path == wat_path).orderBy("record_no").collect()]
        target = os.path.join(root, wat_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            for record in records:  # one gzip member per record, as archives are written
                out.write(gzip.compress(record.encode("utf-8")))
        paths.append(target)
    got = files.read_wat_archives(spark, paths)
    assert canonical(got.collect()) == canonical(table.collect())
    assert got.rdd.getNumPartitions() == len(paths)
    # Several archives read by one task are numbered each from 0, however small its batches are.
    monkeypatch.setattr(files, "BATCH_BYTES", 5000)
    monkeypatch.setattr(files, "CHUNK_BYTES", 700)
    monkeypatch.setattr(files, "_one_task_each", lambda rows: rows.coalesce(1))
    assert canonical(files.read_wat_archives(spark, paths).collect()) == canonical(table.collect())


def test_manifest_and_catalog_text(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    manifest = os.path.join(root, "crawl-data", "CC-MAIN-2025-05", "wat.paths.gz")
    os.makedirs(os.path.dirname(manifest))
    with gzip.open(manifest, "wt") as out:
        out.write("a/b.warc.wat.gz\nc/d.warc.wat.gz\n")
    rows = [tuple(r) for r in files.read_manifests(spark, [manifest]).orderBy("line_no").collect()]
    path = "crawl-data/CC-MAIN-2025-05/wat.paths.gz"
    assert rows == [(path, 0, "a/b.warc.wat.gz"), (path, 1, "c/d.warc.wat.gz")]
    catalog = read_table(spark, sf001, "crawl_catalog").orderBy("line_no").collect()
    text = os.path.join(root, "catalog.txt")
    with open(text, "w") as out:
        out.write("\n".join(r.line for r in catalog))
    got = files.read_catalog(spark, [text]).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in catalog]


def test_zip_members_round_trip(spark, sf001):
    table = read_table(spark, sf001, "register_files")
    root = tempfile.mkdtemp(prefix="run-")
    rows = table.collect()
    paths = set()
    for r in rows:
        path = os.path.join(root, r.archive)
        with zipfile.ZipFile(path, "a") as archive:
            info = zipfile.ZipInfo(r.member, date_time=r.modified_at.timetuple()[:6])
            archive.writestr(info, r.body.encode("utf-8"))
        paths.add(path)
    got = files.read_zip_members(spark, sorted(paths))
    assert canonical(got.collect()) == canonical(rows)
    assert got.rdd.getNumPartitions() == len(rows) > len(paths)


def test_jdbc_round_trip_in_process(spark, odd):
    # Embedded Derby runs inside the Spark JVM: no server and no port.
    url = "jdbc:derby:memory:reglink_raw;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = read_table(spark, odd, "register_entities").limit(300)
    write_jdbc(rows, url, "RAW_ENTITIES", "overwrite", batch_size=50, max_connections=4, properties=props)
    write_jdbc(rows, url, "RAW_ENTITIES", "append", batch_size=50, max_connections=4, properties=props)
    back = read_jdbc(spark, url, "RAW_ENTITIES", props).toDF(*RAW_ENTITIES.names)
    assert canonical(back.collect()) == canonical(rows.collect() * 2)


def test_fetch_copies_files_and_reports_failures(spark):
    from reglink.sources.fetch import fetch_urls

    src = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(src, "crawl-data", "a"))
    with open(os.path.join(src, "crawl-data", "a", "x.gz"), "wb") as out:
        out.write(b"payload" * 1000)
    urls = [f"file://{src}/crawl-data/a/x.gz", f"file://{src}/crawl-data/a/missing.gz"]
    target = tempfile.mkdtemp(prefix="run-")
    rows = {r.url: r for r in fetch_urls(spark.createDataFrame([(u,) for u in urls], "url string"),
                                         f"file://{target}", strip_prefix=f"file://{src}/").collect()}
    ok, missing = rows[urls[0]], rows[urls[1]]
    assert ok.error is None and ok.bytes == 7000
    with open(os.path.join(target, "crawl-data", "a", "x.gz"), "rb") as back:
        assert back.read() == b"payload" * 1000
    assert missing.path is None and missing.error


def test_elements_are_cut_from_chunks_of_any_size(monkeypatch):
    import io

    body = "\ufeff<?xml version='1.0'?><Transfer><!-- <ABR>no</ABR> --><ABR a='1'>é &amp; x</ABR><ABR/><Batch><ABR>2<!-- </ABR> --></ABR ></Batch>\n<ABR>3</ABR></Transfer>"
    for size in (1, 2, 7, 50, 10_000):
        monkeypatch.setattr(files, "CHUNK_BYTES", size)
        assert list(files._abr_elements_of(io.BytesIO(body.encode()))) == ["<ABR a='1'>é &amp; x</ABR>", "<ABR/>", "<ABR>2</ABR >", "<ABR>3</ABR>"]


def test_a_broken_archive_keeps_its_whole_records(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-")
    data = gzip.compress("".join(f"WARC/1.0\r\nrecord {i} {os.urandom(40).hex()}\r\n\r\n" for i in range(2000)).encode())
    for name, content in (("cut.gz", data[: len(data) // 2]), ("whole.gz", data), ("none.gz", b""), ("text.gz", b"not compressed")):
        with open(os.path.join(root, name), "wb") as out:
            out.write(content)
    got = {r[0].rsplit("/", 1)[-1]: r[1] for r in files.archive_records(files.listed_files(spark, [root], "*.gz")).groupBy("wat_path").count().collect()}
    assert got["whole.gz"] == 2000 and 0 < got["cut.gz"] < 2000 and "none.gz" not in got
