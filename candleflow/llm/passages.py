"""Passages that repeat across documents, found with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from candleflow.llm.text import SpanHashes, blocks, mix, span_hashes, words
from candleflow.session import checkpoint_and_tidy
from candleflow.sources.tables import read_table

#: Earlier suffixes that each suffix is compared with, besides the first one of its run.
NEIGHBOURS = 4

SUFFIX = "key long, doc_id long, at long, around binary"


def _suffixes(min_words: int, seed_words: int):
    """Emit a suffix for every minimiser: its first words' hash, its place and the words around them."""
    window = min_words - seed_words + 1
    reach = np.arange(min_words - seed_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = words(block.column("text"))
            n = len(found.starts)
            if n < min_words:
                continue
            hashes = span_hashes(found.data, found.starts, found.ends)
            places = np.arange(n - seed_words + 1)
            grams = SpanHashes(hashes)(places, places + seed_words)
            low, high = np.repeat(found.rows[:-1], np.diff(found.rows)), np.repeat(found.rows[1:], np.diff(found.rows))
            at = np.flatnonzero(places[: n - min_words + 1] + min_words <= high[: n - min_words + 1])
            at = np.unique(at + np.lib.stride_tricks.sliding_window_view(grams, window)[at].argmin(1))
            marks = np.maximum(hashes >> np.uint64(48), 1).astype("<u2")
            left, right = at[:, None] - 1 - reach, at[:, None] + seed_words + reach
            around = np.hstack([
                np.where(left >= low[at][:, None], marks[np.maximum(left, 0)], 0),
                np.where(right < high[at][:, None], marks[np.minimum(right, n - 1)], 0),
            ]).astype("<u2")
            bounds = np.arange(len(at) + 1, dtype=np.int32) * around.shape[1] * 2
            rows = np.searchsorted(found.rows, at, "right") - 1
            yield pa.record_batch(
                [
                    pa.array(grams[at].view(np.int64)),
                    block.column("doc_id").take(pa.array(rows)),
                    pa.array(at - low[at]),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(around)]),
                ],
                ["key", "doc_id", "at", "around"],
            )

    return run


def _common(mine: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words agree from the suffix's first words outwards."""
    differ = np.ones((len(mine), mine.shape[1] + 1), bool)
    differ[:, :-1] = (mine != other) | (mine == 0)
    return differ.argmax(1)


def _compare(min_words: int, seed_words: int):
    """Match each suffix of a sorted run with earlier ones and extend both ways.

    The first and last rows of a partition are passed on as well, because
    their neighbours may lie in the next one. So are the suffixes of runs with
    more rows than a suffix is compared with; ``start_word`` then holds one bit
    for each window of ``min_words`` words around the suffix that was not yet
    found in an earlier document.
    """
    reach = min_words - seed_words
    before = np.arange(reach + 1)
    factors = mix(np.arange(1, reach + 1, dtype=np.uint64))

    def read(batch: pa.RecordBatch) -> list[np.ndarray]:
        around = batch.column("around")
        first = np.frombuffer(around.buffers()[1], np.int32)[around.offset]
        marks = np.frombuffer(around.buffers()[2], "<u2", len(batch) * 2 * reach, first)
        return [batch.column(c).to_numpy() for c in ("key", "doc_id", "at")] + [marks.reshape(-1, 2 * reach)]

    def passed_on(rows: list[np.ndarray], open_windows: np.ndarray | None = None) -> pa.RecordBatch:
        none = pa.nulls(len(rows[0]), pa.int64())
        bits = none if open_windows is None else pa.array((open_windows << before).sum(1))
        raw = pa.array([x.tobytes() for x in rows[3]], pa.binary())
        return pa.record_batch([pa.array(rows[1]), bits, none, none, pa.array(rows[0]), pa.array(rows[2]), raw], NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = read(batch)
            if tail is None:
                head = (new[0] == new[0][0]) & ((new[1] == new[1][0]) | (np.arange(len(new[0])) < NEIGHBOURS))
                yield passed_on([x[head] for x in new])
                tail, told, opening = [x[:0] for x in new], np.zeros(0, bool), new[0][0]
            key, doc, at, around = (np.concatenate(x) for x in zip(tail, new))
            old, n = len(tail[0]), len(key)
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            first = np.repeat(starts, np.diff(np.r_[starts, n]))
            opens = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])
            own = np.repeat(opens, np.diff(np.r_[opens, n]))
            most = np.zeros((2, n), np.int64)
            match = np.full(n, np.iinfo(np.int64).max)
            held = np.zeros((n, reach + 1), bool)
            mine = np.arange(old, n)
            others = [first[old:], *(own[old:] - back for back in range(1, NEIGHBOURS + 1))]
            for side in (around[:, :reach], around[:, reach:]):  # the first that has all words on one side in common
                alike = mix(key.view(np.uint64)) + (side.astype(np.uint64) * factors).sum(1, dtype=np.uint64)
                _, at_first, which = np.unique(alike, return_index=True, return_inverse=True)
                others.append(at_first[which][old:])
            for other in others:
                near = (other >= first[old:]) & (other < own[old:])
                i, j = mine[near], other[near]
                left = _common(around[i, :reach], around[j, :reach])
                right = _common(around[i, reach:], around[j, reach:])
                long = left + right + seed_words >= min_words
                i, j = i[long], j[long]
                most[0, i], most[1, i] = np.maximum(most[0, i], left[long]), np.maximum(most[1, i], right[long])
                match[i] = np.minimum(match[i], doc[j])
                held[i] |= (before <= left[long][:, None]) & (reach - before <= right[long][:, None])
            hit = np.flatnonzero(match < np.iinfo(np.int64).max)
            none = pa.nulls(len(hit), pa.int64())
            found = [doc[hit], at[hit] - most[0, hit], at[hit] + seed_words + most[1, hit], match[hit]]
            yield pa.record_batch([*map(pa.array, found), none, none, pa.nulls(len(hit), pa.binary())], NAMES)
            told = np.r_[told, np.zeros(n - old, bool)]
            sizes = np.diff(np.r_[starts, n])
            crowded = np.repeat((sizes > NEIGHBOURS + 2) | np.logical_or.reduceat(told, starts) | (key[starts] == opening), sizes)
            tell = np.flatnonzero(crowded & ~told & ~held.all(1))
            yield passed_on([x[tell] for x in (key, doc, at, around)], ~held[tell])
            keep = np.arange(first[-1], n)
            if crowded[-1]:
                keep = np.unique(np.r_[first[-1], np.arange(max(first[-1], own[-1] - NEIGHBOURS), own[-1] + 1)])
            tail, told = [x[keep] for x in (key, doc, at, around)], crowded[keep]
        if tail is not None:
            yield passed_on(tail)
            yield passed_on([x[~told] for x in tail], np.ones(((~told).sum(), reach + 1), bool))

    return run


def _windows(min_words: int, seed_words: int):
    """Hash the open windows of ``min_words`` words around each suffix that was passed on."""
    reach = min_words - seed_words
    before = np.arange(reach + 1)
    factors = mix(np.arange(1, 2 * reach + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc, at, bits = (batch.column(c).to_numpy() for c in ("key", "doc_id", "at", "start_word"))
            marks = np.frombuffer(b"".join(batch.column("around").to_pylist()), "<u2").reshape(-1, 2 * reach)
            sums = np.zeros((2, len(key), reach + 1), np.uint64)
            np.cumsum(marks[:, :reach] * factors[:reach], axis=1, out=sums[0, :, 1:])
            np.cumsum(marks[:, reach:] * factors[reach:], axis=1, out=sums[1, :, 1:])
            inside = before <= (marks[:, :reach] > 0).sum(1)[:, None]
            inside &= reach - before <= (marks[:, reach:] > 0).sum(1)[:, None]
            row, left = np.nonzero(inside & (bits[:, None] >> before & 1 > 0))
            hashes = mix(mix(key.view(np.uint64))[row] + sums[0, row, left] + sums[1, row, reach - left])
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(doc[row]), pa.array(at[row] - left)], ["key", "doc_id", "start_word"])

    return run


NAMES = ["doc_id", "start_word", "end_word", "match_doc_id", "key", "at", "around"]
MATCH = "doc_id long, start_word long, end_word long, match_doc_id long, key long, at long, around binary"


def repeated_passages(docs: DataFrame, min_words: int = 50, seed_words: int = 20) -> DataFrame:
    """Find every passage of ``min_words`` words or more that an earlier document holds too.

    Returns ``doc_id, start_word, end_word`` (a half-open range of the text's
    white-space words), ``n_words`` and ``match_doc_id``, the smallest id seen
    to share part of it. "Earlier" is by ``doc_id``, so the first document
    with a passage never loses it.

    Suffixes are kept only at minimisers, chosen by content: any two equal
    passages of ``min_words`` words keep one at the same place. They are
    sorted by the hash of their first ``seed_words`` words and dealt out by
    range, so a passage that millions of documents share spreads over tasks.
    Each is compared with its neighbours (the first of its run, the last ones
    of earlier documents, and the first that agree with it on all words to one
    side) and extended left and right. Where a run has more rows than that, the
    windows of ``min_words`` words that no neighbour holds are matched by their
    hashes, so none is missed. Overlapping matches of a document merge. Null and
    short texts hold no passage; documents without an id are left out, and a
    document is never compared with rows of its own id.
    """
    order = ["key", "doc_id", "at"]
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    suffixes = docs.mapInArrow(_suffixes(min_words, seed_words), SUFFIX)
    compare = _compare(min_words, seed_words)
    found = checkpoint_and_tidy(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, MATCH))
    # A few rows from both ends of each partition: as many as there are partitions, times a constant.
    edges = found.where("key is not null and start_word is null").select("key", "doc_id", "at", "around").distinct()
    across = edges.coalesce(1).sortWithinPartitions(*order).mapInArrow(compare, MATCH)
    crowded = found.where("key is not null and start_word is not null").select("key", "doc_id", "at", "start_word", "around")
    windows = crowded.mapInArrow(_windows(min_words, seed_words), "key long, doc_id long, start_word long")
    shared = windows.groupBy("key").agg(F.min("doc_id").alias("match_doc_id"), F.max("doc_id").alias("last")).where("match_doc_id < last")
    rest = windows.join(shared.drop("last").hint("merge"), "key").where("match_doc_id < doc_id")
    rest = rest.select("doc_id", "start_word", (F.col("start_word") + min_words).alias("end_word"), "match_doc_id")
    matches = found.union(across).where("key is null").select(*NAMES[:4]).union(rest)

    earlier = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("opens", F.coalesce(F.col("start_word") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("match_doc_id").alias("match_doc_id"))
        .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "match_doc_id")
    )


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Take the found passages out of the texts; other columns and texts stay as they are.

    A text keeps everything around the cut, white space before it included.
    ``n_chars``, where there is one, follows the new text. A passage names its
    document by id alone, so where different texts share an id they stay whole.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash")).groupBy("doc_id")
    shared = hashed.agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least < most")
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start_word", "end_word"))).alias("spans"))
    spans = spans.join(shared, "doc_id", "left_anti")
    found = spans.select(F.col("doc_id").alias("spans.doc_id"), "spans")

    @F.pandas_udf(T.StringType())
    def cut(texts, spans):
        out = []
        for text, ranges in zip(texts, spans):
            found = words(pa.array([text]))
            starts = np.r_[found.starts, len(found.data)]
            raw, at, kept = found.data.tobytes(), 0, []
            for span in ranges:
                kept.append(raw[at : starts[span["start_word"]]])
                at = starts[span["end_word"]]
            out.append(b"".join([*kept, raw[at:]]).decode())
        return type(texts)(out)

    carried = docs.select(F.struct("*").alias("doc"))
    joined = carried.join(found, F.col("doc.doc_id") == F.col("`spans.doc_id`"), "left")
    whole = joined.where("spans is null").select("doc.*")
    changed = joined.where("spans is not null").select("doc.*", cut("doc.text", "spans").alias("cut text"))
    new = {"text": F.col("cut text"), "n_chars": F.char_length("cut text").cast("long")}
    return whole.union(changed.select([new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns]))


def passages_repeated_across_documents(spark, data_dir: str) -> DataFrame:
    """Passages of 50 words or more of the document table that an earlier document holds too."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
