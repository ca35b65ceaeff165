"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.components import connected_components
from candleflow.session import run_folder
from candleflow.sources.tables import read_table

#: Shingles whose bits are summed at once.
STEP = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased, words end at white space, and a bit is set if it is
    set in over half of the shingles' XXH64 values. A text of fewer words is
    one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        part = found[at : min(n, at + STEP) + shingle_words - 1]
        runs = zip(*(part[k:] for k in range(shingle_words))) if len(found) > shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


class BKTree:
    """Fingerprints hung under each other by their exact Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, item: int) -> None:
        """Hang an item below the node that has no child at its distance yet."""
        if self.root is None:
            self.root = (item, {})
            return
        node = self.root
        while distance := (item ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (item, {})
                return
            node = child

    def near(self, item: int, radius: int) -> Iterator[int]:
        """Items within the radius, following only edges that can lead to one."""
        todo = [self.root] if self.root else []
        while todo:
            value, children = todo.pop()
            distance = (item ^ value).bit_count()
            if distance <= radius:
                yield value
            if len(children) <= 2 * radius + 1:
                todo += [child for edge, child in children.items() if abs(edge - distance) <= radius]
            else:
                edges = range(distance - radius, distance + radius + 1)
                todo += [children[edge] for edge in edges if edge in children]


def spanning_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all prints within the radius of each other, at most one per print."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for item in prints:
        parent[item] = item
        for other in tree.near(item, radius):
            a, b = top(item), top(other)
            if a != b:
                parent[a] = b
                yield item, other
        tree.add(item)


def _block_masks(radius: int) -> list[int]:
    """Masks of all pairs of ``radius + 2`` blocks: near prints agree on one pair at least."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    block = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(a | b) for a, b in combinations(block, 2)]


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words, seed) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct prints within ``radius`` bits.

    ``prints`` has one row for each distinct ``fingerprint``. Prints within
    the radius agree on two of ``radius + 2`` blocks of bits, so each pair of
    blocks deals the prints into shards, and every shard gets a BK-tree. A
    shard yields a spanning set of links, never all pairs.
    """
    keys = [F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_block_masks(radius))]
    shards = (
        prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1)
        .select(F.array_sort("prints").alias("prints"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                link
                for shard in batch.column("prints")
                for link in spanning_links((shard.values.to_numpy().view(np.uint64)).tolist(), radius)
            ]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return shards.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints chain together within ``radius`` bits.

    Returns one row per document: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included. Copies fold into their fingerprint before any search. Empty and
    null texts have fingerprint 0 and link like others. Rows that repeat are
    returned as often as they come; a row without an id gets the group of its
    fingerprint, and null if no such row has an id.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    grouped = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(grouped, "fingerprint").select("fingerprint", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(smallest, "component").select("fingerprint", "component_id")
    groups = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Keep exactly one row of each near-duplicate group, columns unchanged.

    It is the row with the smallest ``doc_id``; a row without an id stays only
    if no row of its group has one. Of rows that share the id, one stays. The
    rows are written once with a key, so that every later read agrees on it.
    """
    folder = run_folder(docs.sparkSession, "keyed_documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, radius)
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "row")
    firsts = groups.withColumnRenamed("doc_id", "row").join(ids, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def simhash_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the document table: 3-word shingles, 3 bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
