"""Repair the order of turns in damaged conversations at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candleflow.llm.text import blocks

SPACE = " \t\n\x0b\x0c\r"
#: Cost of each edit; a cut-off text that stays adds TRUNCATED.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: A state this much dearer than another is never worth it: two insertions and an edit do the same.
TOO_DEAR = 12
#: Faults in the order in which they count, and their letters.
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}

# A repaired conversation is empty, or system (at most once) and then pairs of user and assistant.
# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_STATES = range(4)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_GIVEN = (2, 2, 3, 2)  # the state after the one role that can be given or inserted in a state
_ENDS = {0: "", 1: "II", 2: "I", 3: ""}
_ROLES = {2: "user", 3: "assistant"}
_LEGAL = {"su", "ua", "au"}


@lru_cache(None)
def _edits(initial: str, fault: str, state: int) -> list[tuple[int, str, int]]:
    """Cost, letters and next state of what can be done with a row: perhaps an insertion, then one edit of it."""
    found = [(DELETE, "D", state)]
    if fault in ("b", "d"):
        return found
    extra = TRUNCATED if fault else 0
    for letters, at in (("", state), ("I", _GIVEN[state])):
        cost = extra + INSERT * len(letters)
        if (at, initial) in _KEPT:
            found.append((cost, letters + "K", _KEPT[at, initial]))
        found.append((cost + REROLE, letters + "R", _GIVEN[at]))
    return found


# Cost vectors hold the least costs of the four states, less their minimum, so few different ones occur.
@lru_cache(1 << 16)
def _forward(vector: tuple, row: tuple[str, str]) -> tuple[tuple, int]:
    """The vector after one more row, and by how much its minimum rose.

    With each cost goes the place of the state's audit among those of all
    states. Audits of the same rows end with an edit of the last one, so none
    begins another, and their order never changes by what follows.
    """
    best: dict = {}
    for state, held in enumerate(vector):
        if held:
            for cost, letters, after in _edits(*row, state):
                best[after] = min(best.get(after, (1 << 60,)), (held[0] + cost, held[1], letters))
    low = min(b[0] for b in best.values())
    best = {s: b for s, b in best.items() if b[0] <= low + TOO_DEAR}
    order = sorted(b[1:] for b in best.values())
    return tuple((best[s][0] - low, order.index(best[s][1:])) if s in best else None for s in _STATES), low


@lru_cache(1 << 16)
def _backward(vector: tuple, row: tuple[str, str]) -> tuple:
    """The vector of costs to the end before one row less."""
    costs = [min((c + vector[after] for c, _, after in _edits(*row, s) if vector[after] is not None), default=None) for s in _STATES]
    low = min(c for c in costs if c is not None)
    return tuple(None if c is None else c - low for c in costs)


def _crossing(forward: tuple, backward: tuple) -> int:
    """The state with the least cost of both ways, and of those the one whose audit comes first."""
    return min((f[0] + b, f[1], s) for s, (f, b) in enumerate(zip(forward, backward)) if f and b is not None)[2]


def _start(state: int) -> tuple:
    return tuple((0, 0) if s == state else None for s in _STATES)


def audit(rows: list[tuple[str, str]]) -> tuple[str, int]:
    """The cheapest edits' initials in order, and their cost, for rows of (role initial, fault).

    Hirschberg's divide and conquer: the costs from the start and those to the
    end meet in the middle row; the state with the least sum splits the
    conversation into two that are solved alike. Memory grows with the rows only.
    """
    vector, cost = _start(0), 0
    for row in rows:
        vector, rise = _forward(vector, row)
        cost += rise
    ends = tuple(INSERT * len(_ENDS[s]) for s in _STATES)
    last = _crossing(vector, ends)
    out = []
    waiting = [(0, len(rows), 0, last)] if rows else []
    while waiting:
        low, high, first, then = waiting.pop()
        if high - low == 1:
            out.append(min(e[:2] for e in _edits(*rows[low], first) if e[2] == then)[1])
            continue
        middle = (low + high) // 2
        ahead, back = _start(first), tuple(0 if s == then else None for s in _STATES)
        for row in rows[low:middle]:
            ahead = _forward(ahead, row)[0]
        for at in range(high - 1, middle - 1, -1):
            back = _backward(back, rows[at])
        state = _crossing(ahead, back)
        waiting += [(middle, high, state, then), (low, middle, first, state)]
    return "".join(out) + _ENDS[last], cost + vector[last][0] + ends[last]


_VERDICT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_NAMES = ["conv_id", *(x.split()[0] for x in _VERDICT.split(", "))]
_ORDER = ["conv_id", "turn", "role", "print"]
_REPAIRED = "conv_id long, place long, role string, text string, edit string"


def _verdict(conv_id: int | None, rows: Iterable[dict]) -> dict:
    turns, last, least, faults, illegal, before = 0, None, None, [], 0, None
    for row in rows:
        if row["fault"] is None:
            continue  # only says that there is such a conversation
        if row["turn"] is not None and row["turn"] != last:
            last, turns = row["turn"], turns + 1
            least = last if least is None else least
        initial = row["role"][:1]
        illegal += before is not None and before + initial not in _LEGAL
        before = initial
        faults.append((initial, row["fault"]))
    letters, cost = audit(faults)
    counts = {name: sum(f == letter for _, f in faults) for name, letter in FAULTS.items()}
    return {"conv_id": conv_id, "gaps": last - least + 1 - turns if turns else 0, **counts, "illegal": illegal, "cost": cost, "audit": letters}


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in _NAMES])
    rows = (row for batch in batches for row in batch.to_pylist())
    held = []
    for conv_id, own in groupby(rows, lambda row: row["conv_id"]):
        held.append(_verdict(conv_id, own))
        if len(held) == 5000 or len(held[-1]["audit"]) > 1 << 16:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _turns(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(text).alias("print"), text.alias("text"))


def judge_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that put its turns in order.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. In order, a
    conversation is empty, or perhaps a system turn and then pairs of user and
    assistant. Returns for each ``conv_id``:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate``, ``truncated``: rows without a visible character,
      with role and text of an earlier row, or not ending in ``.``, ``!`` or
      ``?``; each row counts for the first that holds;
    - ``illegal``: neighbours whose role initials are not su, ua or au;
    - ``cost`` and ``audit``: of the edits Keep, Rerole, Delete and Insert, by
      their initials. Blank and duplicate rows are deleted. Of equally cheap
      audits it is the first in ASCII order.

    Rows are in order of ``turn``, nulls first; those of one turn by role and
    then by a hash of the text. Null roles and texts count as empty.
    ``conversations`` may name ids that have no rows left: they get an empty
    audit. Only hashes of the texts are shuffled. One task goes through a
    conversation, holding a few bytes for each row.
    """
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = F.when(trimmed == "", "b").when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "t").otherwise("")
    marked = _turns(rows).select(*_ORDER, fault.alias("fault"))
    if conversations is not None:
        empty = conversations.select(F.col("conv_id").cast("long")).distinct()
        marked = marked.unionByName(empty, allowMissingColumns=True)
    # The window needs no shuffle of its own: its rows already lie together.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy("turn")) > 1
    known = marked.repartition("conv_id").withColumn("fault", F.when(earlier & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    return known.sortWithinPartitions(*_ORDER, F.col("fault") == "d").mapInArrow(_judge, f"conv_id long, {_VERDICT}")


def _repaired(edits: str, rows: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn that the edits leave."""
    state = 0
    for edit in edits:
        row = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = _KEPT[state, row["role"][:1]] if edit == "K" else _GIVEN[state]
        yield (row["role"] if edit == "K" else _ROLES[state]), (row["text"] if row else ""), edit


def _with_verdicts(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each conversation's verdict and then its rows, in order, in one task."""
    both = verdicts.withColumn("kind", F.lit(0)).unionByName(_turns(rows).withColumn("kind", F.lit(1)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER[1:])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[dict]]]:
    rows = (row for block in blocks(batches) for row in block.to_pylist())
    for _, own in groupby(rows, lambda row: row["conv_id"]):
        yield next(own), own


def repair_conversations(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and the ``edit`` that made each.

    ``verdicts`` comes from :func:`judge_conversations` of the same rows. Inserted turns have an empty text.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held, size = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]), [], 0
        for verdict, own in _conversations(batches):
            for place, (role, text, edit) in enumerate(_repaired(verdict["audit"], own)):
                held.append({"conv_id": verdict["conv_id"], "place": place, "role": role, "text": text, "edit": edit})
                size += 100 + len(text)
                if size > 1 << 21:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return _with_verdicts(rows, verdicts).mapInArrow(repaired, _REPAIRED)


def repaired_digests(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The verdicts with ``repaired_sha256``, of the repaired turns as ``role:text`` joined by newlines.

    A digest needs its text in order, so one task reads a conversation, row by row.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in _NAMES] + [("repaired_sha256", pa.string())])
        held = []
        for verdict, own in _conversations(batches):
            digest = hashlib.sha256()
            for place, (role, text, _) in enumerate(_repaired(verdict["audit"], own)):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            held.append({n: verdict[n] for n in _NAMES} | {"repaired_sha256": digest.hexdigest()})
            if len(held) == 5000 or len(verdict["audit"]) > 1 << 16:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return _with_verdicts(rows, verdicts).mapInArrow(digested, f"conv_id long, {_VERDICT}, repaired_sha256 string")
