"""Streams resume after a stop without loss or repeats, whatever the arrival order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reglink.plans import crawl, inputs, models, register
from reglink.plans.crawl import archive_counts
from reglink.runtime import new_location
from reglink.sources.tables import read_table
from reglink.streaming import streams
from tests.conftest import canonical


def chunked_tables(spark, source: str, name: str, chunks, order_col: str):
    """A fresh tables folder where ``name`` arrives in ``chunks`` (lists of bucket ids)."""
    folder = tempfile.mkdtemp(prefix="run-")
    table = read_table(spark, source, name)
    bucket = (F.xxhash64(*table.columns) % 4 + 4) % 4
    for ids in chunks:
        part = table.where(bucket.isin(*ids)).orderBy(F.col(order_col).desc_nulls_last())
        part.write.mode("append").parquet(f"{folder}/{name}.parquet")
        yield folder


def run_in_chunks(spark, source, name, order_col, job):
    location = new_location(spark, f"test_{name}")
    result = None
    for folder in chunked_tables(spark, source, name, [[3], [0, 2], [1]], order_col):
        result = job(folder, location)
        result.count()
    again = job(folder, location)
    return result, again


def test_pages_append_resumes_without_repeats(spark, sf0001):
    result, again = run_in_chunks(
        spark, sf0001, "wat_records", "record_no",
        lambda d, loc: streams.stream_pages_append(spark, d, location=loc))
    want = canonical(crawl.extract_pages(spark, sf0001).collect())
    assert canonical(result.collect()) == want
    assert canonical(again.collect()) == want


def test_entities_append_resumes_without_repeats(spark, sf001):
    result, again = run_in_chunks(
        spark, sf001, "register_files", "member",
        lambda d, loc: streams.stream_entities_append(spark, d, location=loc))
    want = canonical(register.extract_entities(spark, sf001).collect())
    assert canonical(result.collect()) == want == canonical(again.collect())


def test_dedupe_pages_ignores_arrival_order(spark, odd):
    result, again = run_in_chunks(
        spark, odd, "crawl_companies", "url",
        lambda d, loc: streams.stream_dedupe_pages(spark, d, location=loc, max_files_per_trigger=1))
    staged = models.staged_pages(spark, odd).select(
        "url", "company_name", "industry", "url_normalized", "company_name_normalized")
    want = canonical(staged.collect())
    assert canonical(result.collect()) == want == canonical(again.collect())


def test_match_exact_stream_equals_presence_fact(spark, odd):
    def job(folder, loc):
        # Register tables stay in place; only the page table streams in from the folder.
        for name in ("register_entities", "known_entity_types"):
            path = f"{folder}/{name}.parquet"
            if not os.path.exists(path):
                read_table(spark, odd, name).write.parquet(path)
        return streams.stream_match_exact(spark, folder, location=loc)

    result, again = run_in_chunks(spark, odd, "crawl_companies", "url", job)
    want = canonical(models.web_presence_fact(spark, odd).select("abn", "url", "entity_name", "industry").collect())
    assert canonical(result.collect()) == want == canonical(again.collect())


def test_ingest_counts_stream_equals_batch_counts(spark, sf001):
    result, again = run_in_chunks(
        spark, sf001, "wat_records", "record_no",
        lambda d, loc: streams.stream_ingest_counts(spark, d, location=loc))
    want = canonical(archive_counts(inputs.wat_records(spark, sf001)).collect())
    assert canonical(result.collect()) == want == canonical(again.collect())


def test_empty_folders_give_typed_empty_tables(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("wat_records", "register_files", "crawl_companies"):
        os.makedirs(f"{folder}/{name}.parquet")
    for name in ("register_entities", "known_entity_types"):
        read_table(spark, odd, name).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.stream_pages_append, streams.stream_entities_append, streams.stream_dedupe_pages, streams.stream_match_exact, streams.stream_ingest_counts):
        assert job(spark, folder).collect() == []


def test_reading_costs_no_more_after_many_batches(spark, sf001):
    location = new_location(spark, "test_many")
    folder = next(chunked_tables(spark, sf001, "crawl_companies", [[0]], "url"))
    first = streams.stream_dedupe_pages(spark, folder, location=location)
    for _ in range(4):
        read_table(spark, sf001, "crawl_companies").limit(50).write.mode("append").parquet(f"{folder}/crawl_companies.parquet")
        last = streams.stream_dedupe_pages(spark, folder, location=location)
    folders = {os.path.dirname(f) for f in last.inputFiles()}
    assert len(folders) == 1 and "snapshots" in folders.pop() and last.count() >= first.count()
