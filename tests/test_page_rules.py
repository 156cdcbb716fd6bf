"""Staging rules of web pages on rows written by hand."""

from __future__ import annotations

import pytest

from reglink.functions.rules import page_flag_columns
from reglink.plans import quality
from reglink.schemas import RAW_ENTITIES, RAW_PAGES

# url, company name, industry; then: url, host length, host characters, company, industry.
CASES = [
    (("https://a.com.au/x", "Acme", "retail 24-7"), (True, True, True, True, True)),
    (("HTTP://a.com.au", " ", ""), (True, True, True, False, True)),
    (("https://a.com.au:8080/", None, "a, b"), (True, True, False, False, False)),
    (("http://localhost/a.html", "A", None), (True, True, True, True, True)),
    (("http://http://acme.com.au/", "A", None), (True, True, False, True, True)),
    (("acme.com.au", "A", None), (False, True, True, True, True)),
    (("http://" + "a" * 250 + ".au/", "A", None), (True, True, True, True, True)),
    (("http://" + "a" * 251 + ".au/", "A", None), (True, False, True, True, True)),
    ((None, "A", None), (None, None, None, True, True)),
]


@pytest.mark.parametrize("row, flags", CASES)
def test_page_flags(spark, row, flags):
    pages = spark.createDataFrame([row], "url string, company_name string, industry string")
    found = pages.select(*(c.alias(n) for n, c in page_flag_columns().items())).first()
    assert tuple(found) == flags


def test_reports_on_rejected_and_repeated_pages(spark, tmp_path):
    rows = [("http://a.au/", "Acme", "x"), ("HTTP://A.au/ ", "acme", "x"), ("http://a.au/", "Acme", "x"), ("http://b_c.au/", "", "a,b"), (None, None, None)]
    pages = spark.createDataFrame([(*r, None) for r in rows], RAW_PAGES)
    pages.write.parquet(f"{tmp_path}/crawl_companies.parquet")
    spark.createDataFrame([], RAW_ENTITIES).write.parquet(f"{tmp_path}/register_entities.parquet")
    tables = str(tmp_path)
    rejected = {r.url: r.failed_rules for r in quality.rejected_pages(spark, tables).collect()}
    assert rejected == {"http://b_c.au/": ["host_charset", "company_name", "industry"], None: ["url", "host_length", "host_charset", "company_name"]}
    assert [tuple(r) for r in quality.duplicate_page_groups(spark, tables).collect()] == [("http://a.au/", "acme", 3, 2)]
    summary = {r.rule: (r.failed, r.total) for r in quality.rejection_summary(spark, tables).where("model = 'stage_pages'").collect()}
    assert summary == {"url": (1, 5), "host_length": (1, 5), "host_charset": (2, 5), "company_name": (2, 5), "industry": (1, 5)}
