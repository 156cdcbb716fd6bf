"""Copy remote files (catalog pages, manifests, archives, ZIPs) to shared storage.

A table of URLs is spread over the executors; each task streams its URLs to files
under ``target_dir`` and reports, per URL, the stored path, the bytes copied and the
error if any. A failed URL is reported and skipped, never retried silently, so later
jobs can count missing inputs.
"""

from __future__ import annotations

import shutil
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from reglink.runtime import spread

FETCH_SCHEMA = "url string, path string, bytes bigint, error string"
DEFAULT_TIMEOUT_SECONDS = 30
CHUNK_BYTES = 1 << 20


def _target(target_dir: str, url: str, strip_prefix: str) -> str:
    relative = url[len(strip_prefix):] if strip_prefix and url.startswith(strip_prefix) else url.rsplit("/", 1)[-1]
    return f"{target_dir.rstrip('/')}/{relative.lstrip('/')}"


def _copier(target_dir: str, strip_prefix: str, timeout: int):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        for batch in batches:
            out = []
            for url in batch["url"]:
                path = _target(target_dir, url, strip_prefix)
                try:
                    fs, local = pafs.FileSystem.from_uri(path)
                    fs.create_dir(local.rsplit("/", 1)[0], recursive=True)
                    with urllib.request.urlopen(url, timeout=timeout) as src, fs.open_output_stream(local, compression=None) as dst:
                        shutil.copyfileobj(src, dst, CHUNK_BYTES)
                    out.append((url, path, fs.get_file_info(local).size, None))
                except Exception as error:
                    out.append((url, None, None, f"{type(error).__name__}: {error}"))
            yield pd.DataFrame(out, columns=["url", "path", "bytes", "error"])

    return copy


def fetch_urls(
    urls: DataFrame,
    target_dir: str,
    strip_prefix: str = "",
    timeout: int = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Copy every ``url`` of ``urls`` to ``target_dir``; one report row per URL.

    The stored path keeps the URL's path after ``strip_prefix`` (for example the
    ``crawl-data/...`` layout), else the file name. ``target_dir`` must be a URI every
    executor can write (``file:``, ``hdfs:``, ``s3:`` with a configured file system).
    """
    return spread(urls.select("url")).mapInPandas(_copier(target_dir, strip_prefix, timeout), FETCH_SCHEMA)
