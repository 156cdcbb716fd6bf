"""Readers for the raw inputs: tables, crawl catalogs, WARC/WAT records, register XML."""
