r"""Conversations as training text, assembled column by column.

A turn is written as ``### role: text</turn>`` and a line feed. Inside roles and texts a
backslash goes before every character that could begin or end a mark (``\ # < :`` in
roles, ``\ # <`` in texts), so the template's marks never occur there and reading back is
exact. Segment lengths give cumulative offsets; scatter indices then copy headers and
contents into one preallocated Arrow buffer. The loss mask covers assistants' texts.

Null roles and texts are empty, and a null conv_id is a conversation of its own. Turns
that share a number are ordered by their formatted text; repeated rows are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.batches import text_blocks

HEAD, COLON, END = "### ", ": ", "</turn>\n"
FORMATTED = r"(?s)^### (?P<role>(?:\\.|[^\\:])*): (?P<text>.*)</turn>\n$"


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its values."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), starts


def assemble(segments: list[pa.Array | str], rows: int) -> tuple[pa.Array, np.ndarray]:
    """Row-wise concatenation of the segments, and where each begins in its row (bytes)."""
    sources = []
    for s in segments:
        if isinstance(s, str):
            data = np.frombuffer(s.encode(), np.uint8)
            sources.append((data, np.zeros(rows, np.int64), np.full(rows, len(data))))
        else:
            data, offsets = _bytes_of(s)
            sources.append((data, offsets[:-1], np.diff(offsets)))
    lengths = np.stack([n for _, _, n in sources], axis=1)
    begins = np.cumsum(lengths, axis=1) - lengths
    offsets = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))]).astype(np.int64)
    out = np.empty(offsets[-1], np.uint8)
    for k, (data, starts, n) in enumerate(sources):
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[np.repeat(offsets[:-1] + begins[:, k], n) + inside] = data[np.repeat(starts, n) + inside]
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(out)), begins


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_bytes`` for each turn; the mask is empty but for assistants."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            role = pc.replace_substring_regex(pc.fill_null(block.column("role"), ""), r"([\\#<:])", r"\\\1")
            text = pc.replace_substring_regex(pc.fill_null(block.column("text"), ""), r"([\\#<])", r"\\\1")
            formatted, begins = assemble([HEAD, role, COLON, text, END], block.num_rows)
            loss = np.where(pc.equal(role, "assistant").to_numpy(zero_copy_only=False), begins[:, 4] - begins[:, 3], 0)
            yield pa.RecordBatch.from_arrays(
                [block.column("conv_id"), block.column("turn"), formatted.cast(pa.string()), pa.array(begins[:, 3]), pa.array(loss)],
                ["conv_id", "turn", "formatted", "loss_start", "loss_bytes"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_bytes long")


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests per conversation, computed from the formatted turns alone.

    Turns stream through sorted, so a conversation of any length needs little memory.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]

    def plain(column: pa.Array) -> list[str]:
        return pc.replace_substring_regex(column, r"(?s)\\(.)", r"\1").to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for block in text_blocks(batches, "formatted"):
            done, column = [], block.column("formatted")
            parts = pc.extract_regex(column, FORMATTED)
            masked = [f.encode()[a : a + n].decode() if n else "" for f, a, n in zip(*(block.column(c).to_pylist() for c in ("formatted", "loss_start", "loss_bytes")))]
            rows = zip(block.column("conv_id").to_pylist(), plain(parts.field("role")), plain(parts.field("text")), plain(pa.array(masked, pa.string())), pc.utf8_length(column).to_pylist())
            for conv_id, role, text, loss, chars in rows:
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.turns += 1
                current.chars += chars
                current.loss_chars += len(loss)
                current.all.update(f"{role}\n{text}\n".encode())
                current.loss.update(loss.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if current:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(current.row(), kinds)], names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, schema)
