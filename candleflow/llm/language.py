"""Language of whole texts by rank-order n-gram profiles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candleflow.sources.tables import read_table

#: N-grams in a profile.
SIZE = 300
UNKNOWN = "und"
#: Characters counted at once.
STEP = 1 << 20
_APART = re.compile(r"[\W\d_]+")
# Signs such as ² and ½ count as word characters but are no letters.
_SIGNS = {c: " " for c in map(chr, range(128, 0x20000)) if c.isalnum() and not c.isalpha()}
_NO_SIGNS = str.maketrans(_SIGNS)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all 1- to 3-grams of a text's lower-cased letters, words padded by spaces.

    Each n-gram is one number, 21 bits for each character.
    """
    text = (text or "").lower()
    if not _SIGNS.keys().isdisjoint(text):
        text = text.translate(_NO_SIGNS)
    letters = f" {_APART.sub(' ', text).strip()} "
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at in range(0, len(letters) - 2, STEP):
        codes = np.frombuffer(letters[at : at + STEP + 2].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        one, two, three = codes[1:-1], codes[1:], codes[2:]
        inner = one != 32
        pairs = codes[:-1] << np.uint64(21) | two
        parts = [one[inner], pairs[:-1], (pairs[:-1] << np.uint64(21) | three)[inner]]
        found = np.unique(np.concatenate(parts), return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    return _merged(keys, counts) if len(keys) > 2 else (keys[-1], counts[-1])


def ranked(text: str | None) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by the n-gram."""
    keys, counts = grams(text)
    return keys[np.lexsort((keys, -counts))[:SIZE]]


class Profiles(NamedTuple):
    """``ranks[i, j]``: place of n-gram i in language j's profile, -1 if it isn't there."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language at the least out-of-place distance, and how near it is (0 to 1)."""
        mine = ranked(text)
        if not len(mine) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, mine), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == mine)[:, None], self.ranks[at], -1)
        away = np.where(ranks < 0, SIZE, np.abs(ranks - np.arange(len(mine))[:, None])).sum(0)
        best = int(away.argmin())
        return self.languages[best], 1 - float(away[best]) / (SIZE * len(mine))


def learn_profiles(docs: DataFrame) -> Profiles:
    """Rank the n-grams of each ``lang`` over all given documents.

    Rows without text or language teach nothing. Only the profiles, ``SIZE``
    rows for each language, come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list] = {}
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                texts.setdefault(language, []).append(grams(text.as_py()))
            for language, found in texts.items():
                keys, counts = _merged(*map(list, zip(*found)))
                yield pa.record_batch([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("place", place).where(F.col("place") <= SIZE).toPandas()
    languages, found = sorted(rows["lang"].unique()), np.unique(rows["gram"].to_numpy(np.int64).view(np.uint64))
    ranks = np.full((len(found), len(languages)), -1)
    ranks[np.searchsorted(found, rows["gram"].to_numpy(np.int64).view(np.uint64)), np.searchsorted(languages, rows["lang"]) if languages else []] = rows["place"] - 1
    return Profiles(languages, found, ranks)


def predict_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is all
    when nothing was learned. Ties go to the first language in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def fold(doc_id: str, folds: int):
    """The part of the documents that an id falls into, by its checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predict every document's language, learned from four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(fold("doc_id", 5) != 0))
    found = predict_language(docs, profiles)
    return found.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
