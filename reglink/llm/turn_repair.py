"""Repair of damaged conversations by the cheapest edits.

A sound conversation is one system turn or none, then user and assistant in turn, ending
with an assistant. Turns may be kept, given another role, deleted or inserted; blank and
repeated turns have to go, and every cut-off turn that stays costs one more. Among the
cheapest edits those whose initials (D, I, K, R) come first in ASCII order are taken.

Only a byte per turn enters the search. Sorted turns are cut into pieces. For each piece
the cost from any state to any other is known, so costs to the end of the conversation
are found at the borders of the pieces. Inside a piece the backward costs are stored at
every square root of its length only, and computed again block by block while walking
forward. A conversation of any length is thus repaired by many tasks, and no task holds
its texts.

Null roles and texts count as one space, and a null conv_id names a conversation too.
Turns without a number come first; turns that share one are ordered by role and by a
digest of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.batches import text_blocks
from reglink.runtime import checkpointed, spread

SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
# What the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
INITIALS = "sua?"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
NEVER = 1 << 40

Costs = tuple[int, ...]


def _edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn: (initial, next state, cost), in ASCII order."""
    initial, fault = INITIALS[code >> 2], code & 3
    edits = [("D", state, DELETE)]
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if state in KEPT.get(initial, ()):
            edits.append(("K", KEPT[initial][state], extra))
        edits.append(("R", FOLLOWS[state], REROLE + extra))
    return edits


EDITS = [[_edits(code, state) for state in STATES] for code in range(16)]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs where turns may be inserted first."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


AT_END = _with_inserts([0, NEVER, NEVER, 0])


def _before(code: int, after: Costs) -> Costs:
    """Least costs to the end from before a turn, given those from after it."""
    return _with_inserts([min(cost + after[to] for _, to, cost in EDITS[code][state]) for state in STATES])


@lru_cache(1 << 12)
def passage_costs(codes: bytes) -> list[Costs]:
    """For each last state, the least costs of getting there over the turns from each first state."""
    found = []
    for last in STATES:
        costs = tuple(0 if state == last else NEVER for state in STATES)
        for code in reversed(codes):
            costs = _before(code, costs)
        found.append(costs)
    return found


@lru_cache(1 << 12)
def cheapest_edits(codes: bytes, after: Costs = AT_END, state: int = NOTHING, last: bool = True) -> tuple[str, int]:
    """The ASCII-least cheapest edits of the turns, and the state they end in."""
    step, saved, costs = isqrt(len(codes)) + 1, {len(codes): after}, after
    for i in range(len(codes) - 1, 0, -1):
        costs = _before(codes[i], costs)
        if i % step == 0:
            saved[i] = costs
    audit = []
    for start in range(0, len(codes), step):
        block = codes[start : start + step]
        ahead = [saved[start + len(block)]]
        for code in reversed(block):
            ahead.append(_before(code, ahead[-1]))
        for code in block:
            here, then = ahead.pop(), ahead[-1]
            while True:
                tight = [(edit, to) for edit, to, cost in EDITS[code][state] if cost + then[to] == here[state]]
                if (not tight or tight[0][0] > "I") and INSERT + here[FOLLOWS[state]] == here[state]:
                    audit.append("I")
                    state = FOLLOWS[state]
                    continue
                audit.append(tight[0][0])
                state = tight[0][1]
                break
    while last and state in (SYSTEM, USER):
        audit.append("I")
        state = FOLLOWS[state]
    return "".join(audit), state


def _codes(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, row, code`` of the numbered turns: role initial and first fault in a byte."""
    body = F.rtrim(F.col("text"), F.lit(SPACE))
    brief = checkpointed(turns.select("conv_id", "turn", "role", "row", F.unhex(F.md5("text")).alias("digest"),
                                      (body == "").alias("blank"), F.right(body, F.lit(1)).isin(".", "!", "?").alias("complete")))
    # The join is on single rows, so a turn repeated any number of times makes no large group.
    first = brief.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("first")).select("first.row", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("is_first").isNull(), DUPLICATE).when(~F.col("complete"), TRUNCATED).otherwise(SOUND)
    initial = F.instr(F.lit(INITIALS[:3]), F.substring("role", 1, 1))
    initial = F.when((initial == 0) | (F.col("role") == ""), 3).otherwise(initial - 1)
    return checkpointed(brief.join(first, "row", "left").select("conv_id", "turn", "role", "digest", "row", (initial * 4 + fault).cast("int").alias("code")))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one conversation's sorted turns, numbered in order within the partition."""
    number = 0
    for batch in batches:
        pieces = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "row", "code", "partition")))
        for conv_id, run in groupby(rows, key=lambda r: r[0]):
            run = list(run)
            numbers = [r[1] for r in run if r[1] is not None]
            codes = bytes(r[3] for r in run)
            pieces.append((conv_id, (run[0][4] << 33) + number, codes, [r[2] for r in run], min(numbers, default=None), max(numbers, default=None),
                           len(set(numbers)), [c for costs in passage_costs(codes) for c in costs]))
            number += 1
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        names = ["conv_id", "piece", "codes", "rows", "first_turn", "last_turn", "turns", "passage"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)] if pieces else [pa.array([], k) for k in kinds], names)


def _borders(pieces: list) -> list[tuple]:
    """Least costs to the conversation's end from behind each piece."""
    found, after = [], AT_END
    for i, piece in reversed(list(enumerate(pieces))):
        found.append((piece.piece, list(after), i == 0, i == len(pieces) - 1))
        after = tuple(min(piece.passage[4 * last + state] + after[last] for last in STATES) for state in STATES)
    return found


def _entries(pieces: list) -> list[tuple]:
    """The state in which the edits reach each piece, and what came before it."""
    found, state, turn, code = [], NOTHING, None, None
    for piece in pieces:
        found.append((piece.piece, state, turn, code))
        state, code = piece.ends[state], piece.last_code
        turn = piece.last_turn if piece.last_turn is not None else turn
    return found


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        audits, ends = [], []
        for codes, after, is_first, is_last in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "is_first", "is_last"))):
            found = [cheapest_edits(codes, tuple(after), state, is_last) for state in (STATES[:1] if is_first else STATES)]
            audits.append([a for a, _ in found]), ends.append([s for _, s in found])
        kept = ["conv_id", "piece", "codes", "rows", "first_turn", "last_turn", "turns"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(audits, pa.list_(pa.string())), pa.array(ends, pa.list_(pa.int32()))], [*kept, "audits", "ends"])


def _apply(codes: bytes, audit: str, state: int, rows: list[int]) -> tuple[int, list[tuple[int, str, int | None, str | None]]]:
    """Cost of the edits, and (place, edit, row, new role) of every turn that remains."""
    cost, turns, at = 0, [], 0
    for place, edit in enumerate(audit):
        row = None
        if edit != "I":
            code, row = codes[at], rows[at]
            at += 1
            to, price = next((to, price) for e, to, price in EDITS[code][state] if e == edit)
        else:
            to, price = FOLLOWS[state], INSERT
        cost, state = cost + price, to
        if edit != "D":
            turns.append((place, edit, row, None if edit == "K" else ROLES[to]))
    return cost, turns


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of each piece, and its remaining turns."""
    turn = pa.struct([("place", pa.int64()), ("edit", pa.string()), ("row", pa.int64()), ("role", pa.string())])
    for batch in batches:
        found = []
        for codes, rows, audits, state, code_before in zip(*(batch.column(c).to_pylist() for c in ("codes", "rows", "audits", "state", "code_before"))):
            audit = audits[state]
            cost, turns = _apply(codes, audit, state, rows)
            initials = [INITIALS[c >> 2] for c in (codes if code_before is None else bytes([code_before]) + codes)]
            faults = [c & 3 for c in codes]
            found.append((*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                          cost, audit, [dict(zip(("place", "edit", "row", "role"), t)) for t in turns]))
        kept = ["conv_id", "piece", "first_turn", "last_turn", "turns", "turn_before"]
        kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(turn)]
        columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, "blank", "duplicate", "truncated", "illegal", "cost", "audit", "remaining"])


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report and the repaired turns of ``conversations(conv_id, turn, role, text)``.

    Report: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``; gaps are
    turn numbers missing between the least and the greatest, illegal counts neighbours
    whose roles may not follow each other before the repair. Turns: ``conv_id, piece,
    place, edit, role, text``, in order of piece and place.
    """
    borders_of = F.udf(_borders, "array<struct<piece: long, after: array<long>, is_first: boolean, is_last: boolean>>", useArrow=True)
    entries_of = F.udf(_entries, "array<struct<piece: long, state: int, turn_before: long, code_before: int>>", useArrow=True)
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = checkpointed(spread(conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)).withColumn("row", F.monotonically_increasing_id()))
    order = ["conv_id", "turn", "role", "digest", "row"]
    ordered = _codes(turns).repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "row", "code", F.spark_partition_id().cast("long").alias("partition"))
    pieces = checkpointed(ordered.mapInArrow(
        _pieces, "conv_id long, piece long, codes binary, rows array<long>, first_turn long, last_turn long, turns long, passage array<long>"))
    borders = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "passage"))).alias("pieces")).select(F.explode(borders_of("pieces")).alias("b")).select("b.*")
    walked = checkpointed(pieces.drop("passage").join(borders, "piece").mapInArrow(
        _walk, "conv_id long, piece long, codes binary, rows array<long>, first_turn long, last_turn long, turns long, audits array<string>, ends array<int>"))
    last_code = F.conv(F.hex(F.substring("codes", -1, 1)), 16, 10).cast("int").alias("last_code")
    entries = walked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "ends", "last_turn", last_code))).alias("pieces")).select(
        F.explode(entries_of("pieces")).alias("e")).select("e.*")
    done = checkpointed(walked.join(entries, "piece").mapInArrow(
        _report, "conv_id long, piece long, first_turn long, last_turn long, turns long, turn_before long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, remaining array<struct<place: long, edit: string, row: long, role: string>>"))
    new_turns = F.col("turns") - F.coalesce((F.col("turn_before") == F.col("first_turn")).cast("long"), F.lit(0))
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum(new_turns), F.lit(0))
    report = done.groupBy("conv_id").agg(
        gaps.alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(F.array_sort(F.collect_list(F.struct("piece", "audit")))["audit"], "").alias("audit"))
    remaining = done.select("conv_id", "piece", F.explode("remaining").alias("t")).select("conv_id", "piece", "t.place", "t.edit", "t.row", F.col("t.role").alias("new_role"))
    repaired = remaining.join(turns.select("row", "role", "text"), "row", "left").select(
        "conv_id", "piece", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: digest of each conversation's ``role:text`` lines.

    Turns stream through sorted, since a digest is sequential; none are held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])

        for block in text_blocks(batches, "line"):
            done = []
            for conv_id, line in zip(block.column("conv_id").to_pylist(), block.column("line").cast(pa.binary()).to_pylist()):
                if digest is None or conv_id != current:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            if done:
                yield result()
        if digest:
            done = [(current, digest.hexdigest())]
            yield result()

    lines = repaired.select("conv_id", "piece", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place").mapInArrow(run, "conv_id long, repaired_sha256 string")
