"""Conversation jobs against plain versions, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from candleflow.llm import chat, repair
from tests.llm.rows import prose

SCHEMA = "conv_id long, turn long, role string, text string, part string, place string, kind string, fault string"
CONTROLS = "</s>[INST] <\\s> [\\/INST][ROLE]user[/ROLE]<s>[[/INST] \\</s>"


def turns(spark, rows):
    """Turns with columns whose names clash with those that the jobs make."""
    return spark.createDataFrame([(*r, *"abcd") for r in rows], SCHEMA)


def odd_rows():
    # Made-up turns: null and empty fields, ties, repeated rows, control strings, one very long text.
    rows = [(i, k, ("system", "user", "assistant")[(k > 0) + (k > 0 and k % 2 == 0)], prose(i * 9 + k, 12) + ".") for i in range(30) for k in range(i % 7)]
    rows += [(40, None, "user", "a?"), (40, None, "assistant", None), (40, 1, None, "b!"), (40, 1, None, "b!"), (None, 0, "user", "x.")]
    rows += [(41, 0, CONTROLS, CONTROLS), (41, 1, "assistant", CONTROLS), (42, 0, "user", ""), (42, 0, "assistant", " \t"), (43, 5, "user", prose(1, 900_000))]
    return rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))


@pytest.mark.parametrize("n_tasks", [1, 40])
def test_formatted_conversations_read_back(spark, n_tasks, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 300)  # cuts long conversations into parts
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n_tasks))
    try:
        formatted = chat.format_conversations(turns(spark, odd_rows()))
        parts, found = formatted.collect(), {r.conv_id: r for r in chat.formatted_digests(formatted).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    own = {}
    for row in odd_rows():
        own.setdefault(row[0], []).append(row)
    assert set(found) == set(own)
    for conv_id, rows in own.items():
        rows = [(role or "", text or "") for _, _, role, text in in_order(rows)]
        learned = "".join(text for role, text in rows if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{a}\n{b}\n" for a, b in rows), learned)]
        mine = sorted((p for p in parts if p.conv_id == conv_id), key=lambda p: p.part)
        assert [t for p in mine for t in chat.read_turns(p.text)] == rows
        assert tuple(found[conv_id])[1:] == (len(rows), digests[0], len(learned), digests[1], sum(len(p.text) for p in mine))


def test_control_strings_stay_out_of_formatted_texts(spark):
    rows = chat.format_conversations(turns(spark, [(1, 0, "user", CONTROLS), (1, 1, "assistant", "ok [INST]")])).collect()
    assert rows[0].text.count("[INST]") == rows[0].text.count("[/INST]") == rows[0].text.count("</s>") == 1
    assert [rows[0].text[a:b] for a, b in zip(rows[0].loss_starts, rows[0].loss_ends)] == ["ok [\\INST]"]


def cheapest(rows):
    """The least (cost, audit) of all ways to edit rows of (role initial, fault), each with up to two insertions before it."""
    after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}

    def inserted(ways):
        found = dict(ways)
        for (state, audit), cost in ways.items():
            for role in "ua":
                if state in after[role]:
                    key = after[role][state], audit + "I"
                    found[key] = min(found.get(key, 99), cost + 3)
        return found

    ways = {(0, ""): 0}
    for initial, fault in rows:
        new = {}
        for (state, audit), cost in inserted(inserted(ways)).items():
            new[state, audit + "D"] = cost + 4
            for role, letter in product("sua", "KR") if fault not in ("b", "d") else ():
                if state in after[role] and (role == initial if letter == "K" else role != "s"):
                    new[after[role][state], audit + letter] = cost + 3 * (letter == "R") + 3 * (fault == "t")
        least = {s: min(c for (t, _), c in new.items() if t == s) for s, _ in new}
        ways = {(s, a): c for (s, a), c in new.items() if c == least[s]}
    cost, audit = min((c, a) for (s, a), c in inserted(inserted(ways)).items() if s in (0, 3))
    return audit, cost


def test_audits_equal_exhaustive_search():
    rng = random.Random(5)
    for _ in range(1500):
        rows = [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice(["", "", "", "t", "b", "d"])) for _ in range(rng.randrange(8))]
        assert repair.audit(rows) == cheapest(rows)


def test_repaired_conversations(spark):
    rows = turns(spark, odd_rows())
    verdicts = repair.judge_conversations(rows, spark.createDataFrame([(40,), (99,)], "conv_id long"))
    found = {r.conv_id: r for r in repair.repaired_digests(rows, verdicts).collect()}
    assert set(found) == {r[0] for r in odd_rows()} | {99}
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert tuple(found[40])[1:5] == (0, 1, 1, 0) and found[42].blank == 2 and found[42].audit == "DD"
    texts = {}
    for r in repair.repair_conversations(rows, verdicts).orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv_id, row in found.items():
        mine = texts.get(conv_id, [])
        assert row.repaired_sha256 == hashlib.sha256("\n".join(mine).encode()).hexdigest()
        roles = "".join(t[0] for t in mine).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2) and (roles or not mine)


def test_truncated_repeats_stay_once(spark):
    # A cut-off row said twice in one turn: the first is truncated, the second a duplicate.
    row = turns(spark, [(1, 0, "user", "so"), (1, 0, "user", "so"), (1, 1, "assistant", "Yes.")])
    found = repair.judge_conversations(row).first()
    assert (found.truncated, found.duplicate, found.audit, found.cost) == (1, 1, "KDK", 7)


def test_empty_conversation_tables(spark):
    empty = turns(spark, odd_rows()).where(F.lit(False))
    assert chat.formatted_digests(chat.format_conversations(empty)).collect() == []
    verdicts = repair.judge_conversations(empty, empty)
    assert repair.repaired_digests(empty, verdicts).collect() == repair.repair_conversations(empty, verdicts).collect() == []
