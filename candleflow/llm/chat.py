"""Format conversations as training text with a loss mask, and read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.text import BLOCK, blocks, utf8

#: What stands before and after the text of a turn. The assistant's turns need no opening mark.
MARKS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
#: A turn of any other role names it first: [ROLE]tool[/ROLE]text</s>
NAMED = ("[ROLE]", "[/ROLE]", "</s>")
LEARNED = "assistant"

# A control string in a text gets a backslash after its first character, one
# more if it has some already; taking one away restores the text. No mark holds
# a second bracket, so none can arise where texts and marks meet.
_CONTROL = r"/?(?:INST\]|SYSTEM_PROMPT\]|ROLE\]|s>)"
_ESCAPE = rf"([\[<])(\\*)({_CONTROL})"
_ESCAPED = re.compile(rf"([\[<])(\\*)\\({_CONTROL})")
_MARK = re.compile(rf"([\[<]{_CONTROL})")

#: Segments up to this length are copied together through scatter indices, longer ones one by one.
SHORT = 4096

FORMATTED = "conv_id long, part long, text string, loss_starts array<long>, loss_ends array<long>"
DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), _ESCAPE, r"\1\2\\\3")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _runs(ids: pa.Array) -> np.ndarray:
    """Bounds of the runs of equal ids; nulls are equal."""
    values, null = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)
    changes = np.flatnonzero((values[1:] != values[:-1]) | (null[1:] != null[:-1])) + 1
    return np.concatenate([[0], changes, [len(values)]])


def _whole_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows so that only conversations of over ``BLOCK`` bytes are cut."""
    held = None
    for block in blocks(batches):
        block = block if held is None else pa.concat_batches([held, block])
        last = int(_runs(block.column("conv_id"))[-2])
        if last:
            yield block.slice(0, last)
            held = block.slice(last)
        elif utf8(block.column("text"))[1][-1] >= BLOCK:
            yield block
            held = None
        else:
            held = block
    if held is not None:
        yield held


def _copy_segments(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """Put spans of ``source`` one after the other into a buffer made for them; also returns their bounds there."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    buffer = pa.allocate_buffer(int(bounds[-1]))
    out = np.frombuffer(buffer, np.uint8)
    small = lengths <= SHORT
    n = lengths[small]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    out[np.repeat(bounds[:-1][small], n) + within] = source[np.repeat(starts[small], n) + within]
    for at in np.flatnonzero(~small):
        out[bounds[at] : bounds[at + 1]] = source[starts[at] : starts[at] + lengths[at]]
    return buffer, bounds


def format_rows(ids: pa.Array, roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Ids, formatted texts, and starts and ends of the learned bytes for each run of equal ids."""
    kinds = pc.fill_null(pc.index_in(roles, pa.array(list(MARKS))), len(MARKS)).to_numpy(zero_copy_only=False)
    names, name_bounds = utf8(_escape(pc.if_else(pa.array(kinds == len(MARKS)), roles, "")))
    content, content_bounds = utf8(_escape(texts))
    # Five segments for each turn: opening mark, role name, mark after the name, text, closing mark.
    marks = [(a, "", b) for a, b in MARKS.values()] + [NAMED]
    flat = [m.encode() for row in marks for m in row]
    mark_lengths = np.array([len(m) for m in flat]).reshape(-1, 3)
    mark_starts = np.cumsum(mark_lengths).reshape(-1, 3) - mark_lengths
    fixed = np.frombuffer(b"".join(flat), np.uint8)
    starts, lengths = np.empty((len(kinds), 5), np.int64), np.empty((len(kinds), 5), np.int64)
    starts[:, ::2], lengths[:, ::2] = mark_starts[kinds], mark_lengths[kinds]
    starts[:, 1], lengths[:, 1] = len(fixed) + name_bounds[:-1], np.diff(name_bounds)
    starts[:, 3], lengths[:, 3] = len(fixed) + len(names) + content_bounds[:-1], np.diff(content_bounds)
    buffer, bounds = _copy_segments(np.concatenate([fixed, names, content]), starts.ravel(), lengths.ravel())

    runs = _runs(ids)
    run_starts = bounds[runs * 5]
    formatted = pa.Array.from_buffers(pa.string(), len(runs) - 1, [None, pa.py_buffer(run_starts.astype(np.int32)), buffer])
    learned = np.flatnonzero(kinds == list(MARKS).index(LEARNED))
    firsts = pa.array(np.searchsorted(learned, runs), pa.int32())
    base = run_starts[np.searchsorted(runs, learned, "right") - 1]
    spans = [pa.ListArray.from_arrays(firsts, pa.array(bounds[learned * 5 + k] - base)) for k in (3, 4)]
    return ids.take(pa.array(runs[:-1])), formatted, *spans


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 32
    for block in _whole_conversations(batches):
        ids, *columns = format_rows(*(block.column(c) for c in ("conv_id", "role", "text")))
        yield pa.record_batch([ids, pa.array(np.arange(part, part + len(ids))), *columns], ["conv_id", "part", "text", "loss_starts", "loss_ends"])
        part += len(ids)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as training text, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``text`` and the byte spans of the text to
    learn from (``loss_starts``, ``loss_ends``): the assistant's turns without
    their marks. Control strings inside texts and role names are escaped, and
    :func:`read_turns` restores them.

    Turns are in order of ``turn``, nulls first; rows of one turn by role, then
    by text. Repeated rows stay. Null texts and roles count as empty, null ids
    as one conversation. Other columns are left out.

    Rows are dealt by ranges of conversation and turn, so a conversation of any
    size spreads over tasks. It then comes in several parts, as it does if it
    has over 2 MB; in order of ``part`` they make up the whole.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    # Texts only need their beginning to be dealt; the sort within a task takes the whole.
    dealt = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_format, FORMATTED)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    opening = {a: role for role, (a, _) in MARKS.items()}
    role, name, pieces = LEARNED, None, _MARK.split(formatted)
    for text, mark in zip(pieces[::2], pieces[1::2]):
        if mark == NAMED[1]:
            name = _unescape(text)
        elif mark in opening:
            role = opening[mark]
        elif mark != NAMED[0]:
            yield (role if name is None else name), _unescape(text)
            role, name = LEARNED, None


class _Digest:
    """What has been read of one conversation."""

    def __init__(self) -> None:
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, part: dict) -> _Digest:
        self.chars += len(part["text"])
        for role, said in read_turns(part["text"]):
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        raw = part["text"].encode()
        for start, end in zip(part["loss_starts"], part["loss_ends"]):
            learned = _unescape(raw[start:end].decode())
            self.loss_chars += len(learned)
            self.learned.update(learned.encode())
        return self

    def row(self) -> dict:
        return dict(zip(_DIGEST, (self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars)))


_PART = ["part", "text", "loss_starts", "loss_ends"]
_DIGEST = [x.split()[0] for x in DIGESTS.split(", ")]
_PART_OR_DIGEST = f"{FORMATTED}, {DIGESTS}"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for block in blocks(batches):
        yield from block.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``BLOCK`` characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row.get("text") or "")
        if size > BLOCK:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


_LISTS = pa.list_(pa.int64())
_KINDS = {"text": pa.string(), "loss_starts": _LISTS, "loss_ends": _LISTS, "turns_sha256": pa.string(), "loss_sha256": pa.string()}


def _schema(names: list[str]) -> pa.Schema:
    return pa.schema([(n, _KINDS.get(n, pa.int64())) for n in names])


def _digest_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the conversations that surely have one part; other parts pass as they are."""

    def out() -> Iterator[dict]:
        before = None
        for part, after in pairwise(chain(_rows(batches), [None])):
            if before and after and before["conv_id"] != part["conv_id"] != after["conv_id"]:
                yield {"conv_id": part["conv_id"]} | _Digest().add(part).row()
            else:
                yield part
            before = part

    return _batches(out(), _schema(["conv_id", *_PART, *_DIGEST]))


def _digest_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all conversations, whose parts follow each other."""

    def out() -> Iterator[dict]:
        for conv_id, parts in groupby(_rows(batches), lambda row: row["conv_id"]):
            digest = _Digest()
            for part in parts:
                if part["n_turns"] is None:
                    digest.add(part)
                else:
                    yield {n: part[n] for n in ("conv_id", *_DIGEST)}
            if digest.n_turns:
                yield {"conv_id": conv_id} | digest.row()

    return _batches(out(), _schema(["conv_id", *_DIGEST]))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return counts and SHA-256 digests for each.

    ``turns_sha256`` is of role, newline, text and newline of every turn;
    ``loss_sha256`` of all text under the loss mask, ``loss_chars`` long;
    ``formatted_chars`` counts the characters of the formatted text.

    ``formatted`` comes from :func:`format_conversations`, in its order. Only
    conversations in several parts, and those at the ends of tasks, are
    shuffled. A digest needs its text in order, so one task reads such a
    conversation, part by part.
    """
    rest = formatted.mapInArrow(_digest_alone, _PART_OR_DIGEST).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return rest.mapInArrow(_digest_rest, f"conv_id long, {DIGESTS}")
