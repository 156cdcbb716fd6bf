"""Readers for the raw files themselves: catalog and manifest text, WAT archives, ZIPs.

They produce the same rows as the landed tables (``crawl_catalog``, ``wat_paths``,
``wat_records``, ``register_files``), so every job downstream works on either. Spark
lists the files; each text file or archive, and each member of a ZIP, is then streamed
once by a task of its own. Lines and records are numbered while they are read, so their
numbers don't depend on how files are dealt to tasks. Executors need the files on
storage they can all read.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
import zipfile
import zlib
from codecs import getincrementaldecoder
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reglink.runtime import checkpointed
from reglink.schemas import REGISTER_FILES
from reglink.sources.register_xml import ABR_ELEMENT, COMMENT

ABR_ELEMENT_SCHEMA = "archive string, member string, record_ordinal bigint, abr_xml string"
ELEMENT_BATCH_ROWS = 2000
BATCH_BYTES, CHUNK_BYTES = 8 << 20, 1 << 20

WARC_VERSION_LINE = "WARC/1.0\r\n"


def listed_files(spark: SparkSession, paths: list[str], name: str | None = None) -> DataFrame:
    """``path`` of each file given, or of all files under the given folders whose name fits the glob ``name``."""
    reader = spark.read.format("binaryFile")
    if name:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", name)
    return reader.load(paths).select("path")


def _one_task_each(rows: DataFrame) -> DataFrame:
    rows = checkpointed(rows)
    return rows.repartition(max(1, rows.count()))


def relative_path(path: Column, anchor: str | None) -> Column:
    """The part of a file URI from ``anchor`` on (e.g. ``crawl-data/``), else the URI."""
    if anchor is None:
        return path
    return F.coalesce(F.nullif(F.regexp_extract(path, rf"({anchor}.*)$", 1), F.lit("")), path)


def _open(uri: str):
    import pyarrow.fs as pafs

    fs, path = pafs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _pieces(stream, separator: bytes) -> Iterator[bytes]:
    """The parts of a stream between separators; the last one only if it holds anything.

    A compressed file that breaks off ends with what could be read of its last part.
    """
    rest = b""
    try:
        while chunk := stream.read1(CHUNK_BYTES):
            *done, rest = (rest + chunk).split(separator)
            yield from done
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield rest
        return
    if rest:
        yield rest


def numbered_pieces(files: DataFrame, separator: str, keep_empty: bool) -> DataFrame:
    """``path, number, piece`` for the parts of each file in ``files(path)``, numbered from 0 per file."""
    mark = separator.encode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            numbers = range(number - len(held), number)
            texts = [p.decode("utf-8", "replace") for p in held]
            return pa.RecordBatch.from_arrays([pa.array([uri] * len(held)), pa.array(numbers, pa.int64()), pa.array(texts, pa.string())], ["path", "number", "piece"])

        for uri in (u for b in batches for u in b.column("path").to_pylist()):
            held, size, number = [], 0, 0
            with _open(uri) as handle:
                for piece in _pieces(gzip.GzipFile(fileobj=handle) if uri.endswith(".gz") else handle, mark):
                    if not piece and not keep_empty:
                        continue
                    held.append(piece)
                    size, number = size + len(piece), number + 1
                    if size >= BATCH_BYTES:
                        yield batch()
                        held, size = [], 0
            if held:
                yield batch()

    return _one_task_each(files).mapInArrow(read, "path string, number long, piece string")


def read_text_lines(spark: SparkSession, paths: list[str], anchor: str | None = None) -> DataFrame:
    """(path, line_no, line) for every line of text or gzip files, numbered from 0 per file.

    A final newline does not produce an empty last line.
    """
    lines = numbered_pieces(listed_files(spark, paths), "\n", keep_empty=True)
    return lines.select(relative_path(F.col("path"), anchor).alias("path"), F.col("number").alias("line_no"), F.regexp_replace("piece", r"\r\z", "").alias("line"))


def read_catalog(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Crawl catalog text as (line_no, line), numbered from 1 across the given files."""
    lines = read_text_lines(spark, paths)
    ordered = Window.orderBy("path", "line_no")
    return lines.select((F.row_number().over(ordered)).cast("long").alias("line_no"), "line")


def read_manifests(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Manifest lines as (manifest_path, line_no, line); paths keep ``crawl-data/...``."""
    return read_text_lines(spark, paths, "crawl-data/").select(
        F.col("path").alias("manifest_path"), "line_no", "line"
    )


def archive_records(archives: DataFrame) -> DataFrame:
    """(wat_path, record_no, record) for every record frame of the gzip archives in ``archives(path)``.

    Splitting on the version line is safe for WAT files, whose JSON payloads cannot hold
    a raw line break.
    """
    pieces = numbered_pieces(archives, WARC_VERSION_LINE, keep_empty=False)
    return pieces.select(
        relative_path(F.col("path"), "crawl-data/").alias("wat_path"),
        F.col("number").alias("record_no"),
        F.concat(F.lit(WARC_VERSION_LINE), F.col("piece")).alias("record"),
    )


def read_wat_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``archive_records`` of the given files."""
    return archive_records(listed_files(spark, paths))


def _directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for uri in (u for b in batches for u in b["path"]):
        with _open(uri) as handle, zipfile.ZipFile(handle) as archive:
            rows = [(uri, i.filename, dt.datetime(*i.date_time)) for i in archive.infolist() if not i.is_dir()]
        yield pd.DataFrame(rows, columns=["path", "member", "modified_at"])


def zip_directory(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, member, modified_at) for every member of the given ZIP archives."""
    return listed_files(spark, paths).mapInPandas(_directories, "path string, member string, modified_at timestamp_ntz")


def _bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (r for b in batches for r in b.itertuples()):
        with _open(row.path) as handle, zipfile.ZipFile(handle) as archive:
            body = archive.read(row.member).decode("utf-8")
        yield pd.DataFrame({"archive": [row.path.rsplit("/", 1)[-1]], "member": [row.member], "modified_at": [row.modified_at], "body": [body]})


def read_zip_members(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(archive, member, modified_at, body) for every member of the given ZIP archives."""
    return _one_task_each(zip_directory(spark, paths)).mapInPandas(_bodies, REGISTER_FILES)


def _abr_elements_of(stream) -> Iterator[str]:
    """The text of each ABR element of an XML stream; little more than a chunk is held.

    Elements are cut out before they are parsed, so a broken one spoils no other.
    """
    decoder, held, ended = getincrementaldecoder("utf-8-sig")("replace"), "", False
    while not ended:
        chunk = stream.read(CHUNK_BYTES)
        ended = not chunk
        held += decoder.decode(chunk, ended)
        whole = re.match(r"(?s).*</ABR\s*>", held)
        end = len(held) if ended else whole.end() if whole else 0
        # An end tag inside a comment ends nothing.
        if ended or held.rfind("<!--", 0, end) <= held.rfind("-->", 0, end):
            yield from re.findall(ABR_ELEMENT, re.sub(COMMENT, "", held[:end]))
            held = held[end:]


def _elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "member", "record_ordinal", "abr_xml"]
    for row in (r for b in batches for r in b.itertuples()):
        name, rows = row.path.rsplit("/", 1)[-1], []
        with _open(row.path) as handle, zipfile.ZipFile(handle) as archive, archive.open(row.member) as member:
            for ordinal, xml in enumerate(_abr_elements_of(member)):
                rows.append((name, row.member, ordinal, xml))
                if len(rows) >= ELEMENT_BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def read_zip_abr_elements(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(archive, member, record_ordinal, abr_xml) for every ABR element of the ``.xml``
    members of the given ZIP archives, for ``register_xml.parse_elements``.

    Members are streamed and never held whole, so a member of any size fits.
    """
    members = zip_directory(spark, paths).where(F.col("member").endswith(".xml"))
    return _one_task_each(members).mapInPandas(_elements, ABR_ELEMENT_SCHEMA)
