"""Link business-register records to the web pages that represent them, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   read crawl catalogs, manifests, WARC/WAT records and register XML.
* ``functions`` column expressions: normalisation, URL hosts, dates, validation rules.
* ``operators`` staging (validate, deduplicate, number), exact and edit-distance
  linkage, connected components, deterministic caps and data-quality checks.
* ``sinks``     raw and published tables on shared storage.
* ``streaming`` incremental versions of ingestion, deduplication and matching.
* ``plans``     the composed jobs and reports, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
