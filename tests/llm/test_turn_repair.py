"""Conversation repair on made-up turns, against a search through all edits."""

from __future__ import annotations

import random
from functools import cache

import pytest

from tickwise.llm import tables, turn_repair
from tickwise.llm.digests import joined_sha256

SOUND = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns: list[tuple[str, str]]) -> dict:
    """Faults and the cheapest edits of one conversation, by trying every edit everywhere."""
    faults, seen = [], set()
    for role, text in turns:
        told = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not told else "duplicate" if (role, text) in seen else "" if told[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def least(i: int, last: str, added: int) -> tuple[int, str, tuple]:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if added < 3:
            role = "a" if last == "u" else "u"
            cost, audit, rest = least(i, role, added + 1)
            found.append((cost + 5, "I" + audit, ((role, ""), *rest)))
        if i < len(turns):
            role, text = turns[i]
            cost, audit, rest = least(i + 1, last, 0)
            found.append((cost + 2, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] == "truncated" else 0
                for edit, new in (("K", role), ("R", "u"), ("R", "a")):
                    if new[:1] and new[0] in SOUND[last]:
                        cost, audit, rest = least(i + 1, new[0], 0)
                        found.append((cost + more + (edit == "R"), edit + audit, ((new, text), *rest)))
        return min(found, default=(10**9, "", ()))

    cost, audit, kept = least(0, "", 0)
    names = {"u": "user", "a": "assistant"}
    return {
        **{x: faults.count(x) for x in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit, "kept": [(names.get(r, r), t) for r, t in kept],
    }


@pytest.mark.parametrize("chunk_turns", [2, 3, 1024])
def test_repair_equals_a_search(spark, chunk_turns):
    tables.prepare(spark)
    rng = random.Random(chunk_turns)
    rows, want = [], {}
    for conv in range(150):
        n = rng.choice([1, 2, 5, 8, 13])
        truncated, said = rng.random(), []
        for turn in range(n):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]) if rng.random() < 0.5 else ("user", "assistant")[turn % 2]
            said.append((role, rng.choice(["yes.", "no!", "", " \n", f"turn {turn}"]) if rng.random() < 0.4 else f"turn {turn}" + ("" if rng.random() < truncated else ".")))
        rows += [(conv, 3 * i, role or None, text or None, "kept out") for i, (role, text) in enumerate(said)]
        want[conv] = searched(said) | {"gaps": 2 * (n - 1)}
    rows += [(None, 0, "user", "no conversation.", "kept out")]
    found, repaired = turn_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3), chunk_turns)
    kept: dict[int, list] = {conv: [] for conv in want}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place, r.nth)):
        kept[r.conv_id].append((r.role, r.text))
    for r in found.collect():
        expected = want.pop(r.conv_id)
        assert kept[r.conv_id] == expected.pop("kept")
        assert {k: r[k] for k in expected} == expected
    assert not want


def test_repeated_numbers_and_empty_tables(spark):
    rows = [(1, None, "user", "b."), (1, None, "assistant", "c."), (1, 4, "user", "b."), (2, None, "user", "?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.asDict() for r in turn_repair.repair(turns)[0].collect()}
    assert found[1] == {"conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 1, "cost": 4, "audit": "RRD"}
    assert found[2]["audit"] == "D" and found[2]["cost"] == 2
    assert [x.count() for x in turn_repair.repair(turns.where("conv_id < 0"))] == [0, 0]


def test_joined_checksum(spark):
    import hashlib

    rows = [(i % 3, i, f"piece {i}" if i % 4 else None) for i in range(50)]
    found = joined_sha256(spark.createDataFrame(rows, "k long, n long, t string").repartition(4), "k", ["n"], "t", ",", "sum")
    want = {k: hashlib.sha256(",".join(t or "" for a, _, t in rows if a == k).encode()).hexdigest() for k in range(3)}
    assert {r.k: r["sum"] for r in found.collect()} == want
