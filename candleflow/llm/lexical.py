"""Rank documents for query texts by the terms they share, exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candleflow.llm.text import blocks, span_hashes, words
from candleflow.session import run_folder
from candleflow.sources.tables import read_table

#: Best documents kept for each item.
TOP = 20
#: Bytes of query texts searched in one pass over the documents.
QUERY_BLOCK = 4 << 20
#: Bytes of documents whose term masks are grouped together.
SEARCH_BLOCK = 8 << 20

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_NO_ID = np.iinfo(np.int64).max
_FOUND = "item int, doc_id long, score long"

#: The same ranking in SQL, for small tables.
RANKED_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), lengths AS (
  SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id
), totals AS (
  SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM lengths
), postings AS (
  SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term
), weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM postings, totals GROUP BY term, n_docs
), scores AS (
  SELECT item_id, doc_id,
    CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (100 - 25 + (25 * n * n_docs) // n_terms)))) AS BIGINT) AS score
  FROM item_terms JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""


class Terms(NamedTuple):
    """Term hashes of a block of texts; ``rows[i]:rows[i + 1]`` are those of text i."""

    hashes: np.ndarray
    rows: np.ndarray


def terms(column: pa.Array) -> Terms:
    """All terms of whole texts, repeats included."""
    found = words(column, _APART)
    return Terms(span_hashes(_LOWER[found.data], found.starts, found.ends), found.rows)


class Postings(NamedTuple):
    """How often each document of a block holds each query term, ordered by term; and how many terms it has in all."""

    term: np.ndarray
    doc: np.ndarray
    tf: np.ndarray
    n_terms: np.ndarray


def postings(column: pa.Array, vocabulary: np.ndarray) -> Postings:
    hashes, rows = terms(column)
    n_terms = np.diff(rows)
    at = np.searchsorted(vocabulary, hashes)
    held = np.zeros(len(at), bool) if not len(vocabulary) else vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes
    doc = np.repeat(np.arange(len(n_terms)), n_terms)[held]
    pair, tf = np.unique(at[held] * len(n_terms) + doc, return_counts=True)
    return Postings(pair // max(1, len(n_terms)), pair % max(1, len(n_terms)), tf, n_terms)


class Item(NamedTuple):
    """A query: its distinct terms as places in the vocabulary, and their weights times repeats."""

    terms: np.ndarray
    weights: np.ndarray


def _value(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


def best_of_block(item: Item, block: Postings, m: np.ndarray, ids: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Merge a block's documents into an item's best ones, rows of (-score, doc_id) in order.

    Documents are grouped by which of the item's terms they hold, a bitmap for
    each document. A group can score no higher than its terms allow at the
    highest frequency and shortest document of the block. Groups are scored from
    the highest such bound on, until the bound falls below the last kept score.
    """
    firsts, lasts = np.searchsorted(block.term, item.terms), np.searchsorted(block.term, item.terms, "right")
    masks = np.zeros((-(-len(item.terms) // 64), len(m)), np.uint64)
    bounds = np.zeros(len(item.terms), np.int64)
    for k, (a, b) in enumerate(zip(firsts, lasts)):
        if a < b:
            masks[k >> 6, block.doc[a:b]] |= np.uint64(1 << (k & 63))
            bounds[k] = item.weights[k] * _value(block.tf[a:b].max(), m.min())
    group = np.zeros(len(m), np.int64)
    for word in masks:  # the groups of several words are those of their pairs
        distinct, at = np.unique(word, return_inverse=True)
        group = np.unique(group * len(distinct) + at, return_inverse=True)[1]
    _, some = np.unique(group, return_index=True)
    held = np.unpackbits(masks[:, some].T.copy().view(np.uint8), axis=1, bitorder="little")[:, : len(bounds)]
    highest = held @ bounds
    order = np.argsort(-highest, kind="stable")
    members = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[members], np.arange(len(some) + 1))

    at, step = 0, TOP
    while at < len(order):
        limit = max(1, -best[-1, 0]) if len(best) == TOP else 1
        chosen = order[at : at + step]
        chosen = chosen[highest[chosen] >= limit]
        if not len(chosen):
            break
        docs = np.concatenate([members[starts[g] : starts[g + 1]] for g in chosen])
        place = np.full(len(m), -1)
        place[docs] = np.arange(len(docs))
        score = np.zeros(len(docs), np.int64)
        for k, (a, b) in enumerate(zip(firsts, lasts)):
            to = place[block.doc[a:b]]
            inside = to >= 0
            score[to[inside]] += item.weights[k] * _value(block.tf[a:b][inside], m[block.doc[a:b][inside]])
        found = np.column_stack([-score, ids[docs]])[score > 0]
        best = np.concatenate([best, found])
        best = best[np.lexsort((best[:, 1], best[:, 0]))][:TOP]
        at, step = at + step, step * 4
    return best


def _search_block(docs: DataFrame, queries: list[Terms]) -> DataFrame:
    """The best documents for the queries, numbered by their places, from two passes over the documents."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([q.hashes for q in queries]))
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value) + 2, np.int64)
        for block in blocks(batches):
            held = postings(block.column("text"), shared.value)
            found[:-2] += np.bincount(held.term, minlength=len(shared.value))
            found[-2:] += (held.n_terms > 0).sum(), held.n_terms.sum()
        yield pa.record_batch([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["term", "n"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row["term"]] = row["n"]
    n_docs, n_terms = map(int, totals[-2:])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in totals[:-2].tolist()], np.int64)
    items = []
    for query in queries:
        distinct, repeats = np.unique(np.searchsorted(vocabulary, query.hashes), return_counts=True)
        items.append(Item(distinct, weights[distinct] * repeats))
    shared_items = spark.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in shared_items.value]
        for block in blocks(batches, size=SEARCH_BLOCK):
            held = postings(block.column("text"), shared.value)
            m = 100 - 25 + 25 * held.n_terms * n_docs // max(1, n_terms)
            ids = block.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for i, item in enumerate(shared_items.value):
                if len(item.terms):
                    best[i] = best_of_block(item, held, m, ids, best[i])
        place = np.repeat(np.arange(len(best), dtype=np.int32), [len(b) for b in best])
        found = np.concatenate(best)
        ids = pa.array(found[:, 1], mask=found[:, 1] == _NO_ID)
        yield pa.record_batch([pa.array(place), ids, pa.array(-found[:, 0])], ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _FOUND)


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, Terms]]]:
    """The items' ids and terms in blocks of about ``QUERY_BLOCK`` bytes of text, or one longer text."""
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append((row["item_id"], terms(pa.array([row["text"]], pa.string()))))
        size += len((row["text"] or "").encode())
        if size >= QUERY_BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` highest-scoring documents for each item, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. A shared term counts more the rarer it is, the more often the
    document holds it and the shorter the document is (BM25 in whole numbers).
    Equal scores rank by ``doc_id``, nulls last. Documents that share no
    weighty term with an item are left out, so an item can have fewer rows.

    Null and empty texts have no terms. Equal rows of ``items`` count once;
    different texts of one id are ranked apart. Each row of ``docs`` is a
    document of its own.

    The items are the smaller side. They pass in blocks of bounded size, each
    searched against all documents: one pass counts the terms, one finds the best
    of each task, of which the best are kept. Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranked")
    written = []
    for block in _query_blocks(items.select(F.col("item_id").cast("long"), "text").distinct()):
        found = _search_block(docs, [query for _, query in block])
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "item int, item_id long")
        written.append(f"{folder}/{len(written)}")
        top.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score").write.parquet(written[-1])
    schema = "item_id long, rank int, doc_id long, score long"
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
