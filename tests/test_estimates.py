"""Estimated reports stay within their promised error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from reglink.functions.text import url_host
from reglink.plans import crawl, models, presence


def test_distinct_hosts_within_five_percent(spark, sf001):
    exact = crawl.extract_pages(spark, sf001).groupBy(
        F.regexp_extract("wat_path", r"crawl-data/([^/]+)", 1).alias("crawl_id")
    ).agg(F.count_distinct(F.lower(url_host("url"))).alias("exact"), F.count(F.lit(1)).alias("n"))
    est = crawl.approx_distinct_hosts(spark, sf001)
    rows = exact.join(est, "crawl_id", "full").collect()
    assert rows and all(abs(r.distinct_hosts - r.exact) <= 0.05 * r.exact and r.rows == r.n for r in rows)


def test_distinct_names_by_state_within_five_percent(spark, odd):
    exact = models.staged_entity_rows(spark, odd).groupBy("entity_state").agg(
        F.count_distinct(F.lower("entity_name")).alias("exact"), F.count(F.lit(1)).alias("n"))
    est = presence.approx_distinct_names_by_state(spark, odd)
    rows = exact.join(est, exact["entity_state"].eqNullSafe(est["entity_state"])).collect()
    assert len(rows) == exact.count()
    assert all(abs(r.distinct_names - r.exact) <= 0.05 * r.exact and r.entities == r.n for r in rows)


def test_heavy_hitter_thresholds(spark, sf001):
    pages = models.staged_page_rows(spark, sf001)
    n = pages.count()
    truth = {r.company_name_normalized: r["count"] for r in pages.groupBy("company_name_normalized").count().collect()}
    got = {r.company_name_normalized: r.pages for r in presence.approx_title_heavy_hitters(spark, sf001).collect()}
    assert {t for t, f in truth.items() if f >= 0.01 * n} <= set(got)
    assert all(truth[t] >= 0.005 * n and abs(got[t] - truth[t]) <= 0.005 * n for t in got)
