"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import re
from itertools import product

import pytest

from reglink.llm import turn_repair
from reglink.llm.turn_repair import INITIALS, cheapest_edits


def brute_force(codes: bytes) -> tuple[int, str]:
    """Least (cost, edits) over every string of edits with at most two inserts in a place."""
    best = (1 << 30, "")
    gaps = ["", "I", "II"]
    for inserts in product(gaps, repeat=len(codes) + 1):
        for edits in product("DKR", repeat=len(codes)):
            if any(c & 3 > 1 and e != "D" for c, e in zip(codes, edits)):
                continue
            audit = "".join(g + e for g, e in zip(inserts, edits)) + inserts[-1]
            roles, at, cost = "", 0, 0
            for e in audit:
                wanted = "a" if roles[-1:] == "u" else "u"
                if e == "I":
                    roles, cost = roles + wanted, cost + 2
                    continue
                code, at = codes[at], at + 1
                roles += {"D": "", "K": INITIALS[code >> 2], "R": wanted}[e]
                cost += {"D": 3, "K": 0, "R": 2}[e] + (code & 3 == 1 and e != "D")
            if (cost, audit) < best and re.fullmatch("(s?(ua)+)?", roles):
                best = (cost, audit)
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_edits_equal_brute_force(length):
    kinds = [0, 4, 8, 12, 5, 9, 6] if length == 3 else [*range(10), 12, 13, 15]
    for codes in map(bytes, product(kinds, repeat=length)):
        assert cheapest_edits(codes)[0] == brute_force(codes)[1], codes


def plain(rows: list[tuple]) -> tuple:
    """The report and digest of one conversation in plain Python, edits from one undivided search."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, codes, faults = set(), [], [0, 0, 0, 0]
    for _, role, text in rows:
        body = text.rstrip(turn_repair.SPACE)
        fault = 3 if not body else 2 if (role, text) in seen else 1 if body[-1] not in ".!?" else 0
        seen.add((role, text))
        faults[fault] += 1
        codes.append(("sua".index(role[0]) if role[:1] and role[0] in "sua" else 3) * 4 + fault)
    audit, roles, lines, left, cost = cheapest_edits(bytes(codes))[0], "", [], list(zip(rows, codes)), 0
    for e in audit:
        wanted = "assistant" if roles[-1:] == "u" else "user"
        (_, role, text), code = left.pop(0) if e != "I" else ((0, "", ""), 0)
        cost += {"D": 3, "K": 0, "R": 2, "I": 2}[e] + (e in "KR" and code & 3 == 1)
        if e != "D":
            role = role if e == "K" else wanted
            roles += role[0]
            lines.append(f"{role}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = ["".join(INITIALS[c >> 2] for c in p) for p in zip(codes, codes[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults[3], faults[2], faults[1],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_over_many_pieces(spark):
    """Batches of three turns cut most conversations into pieces, which must not show."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 3, "user", "Why?"), (1, 4, "user", "And"),
        (1, 7, "assistant", "Yes."), (1, 7, "assistant", "Yes."), (1, 8, "user", "Thanks!"),
        (2, None, "user", "First."), (2, None, None, "No role."), (2, 5, "assistant", None), (2, 5, "", "x" * 100_000),
        (3, 1, "assistant", " \n"), (4, 2, "user", "Only one "), (None, 1, "user", "é."), (None, 2, "assistant", "ü."),
        *((5, i, "user" if i % 3 else "assistant", f"Turn {i % 40}" + "." * (i % 5 > 0)) for i in range(0, 200, 2)),
    ]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        report, turns = turn_repair.repair(spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, row int"))
        digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.digests(turns).collect()}
        got = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {c: plain([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_no_turns(spark):
    report, turns = turn_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == turns.collect() == turn_repair.digests(turns).collect() == []
