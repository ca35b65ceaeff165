"""Score documents by how much better a model of wanted text predicts them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.text import mix, span_hashes, words
from candleflow.sources.tables import read_table

#: Weight of the single word's estimate, in observations.
PRIOR = 5.0

#: Documents are counted and scored in blocks of about this many bytes of text.
BLOCK_BYTES = 4 << 20

#: What a key counts, in its two lowest bits: word pairs, words before another, words.
PAIR, BEFORE, WORD = range(3)

COUNTS = "block long, part long, steps binary, target binary, background binary"
TOTALS = "block long, part long, target binary, background binary, words long, target_words long, background_words long"


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers of 64 bits, all their first bytes first, as small numbers shrink most that way."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    raw = pa.input_stream(packed.as_buffer(), compression="zstd").read()
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _documents(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's documents, and which of them are on the list of wanted ones."""
    listed = block.column("listed").to_numpy()
    docs = block.filter(pa.array(~listed)).combine_chunks()
    wanted = pc.is_in(docs.column("doc_id"), value_set=block.filter(pa.array(listed)).column("doc_id").drop_null())
    return docs, wanted.to_numpy()


def _keys(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's different keys in order, each word's place among them by kind, and each text's number of words.

    A text's first word follows the hash 0.
    """
    found = words(pa.concat_arrays(docs.column("text").chunks) if len(docs) else pa.array([], pa.string()))
    after = span_hashes(found.data, found.starts, found.ends)
    before = np.r_[np.zeros(1, np.uint64), after][: len(after)]
    before[found.rows[:-1][np.diff(found.rows) > 0]] = 0
    kinds = [mix(before * np.uint64(0x9E3779B97F4A7C15) + after), mix(before + np.uint64(1)), after]
    keys = np.concatenate([x & ~np.uint64(3) | np.uint64(kind) for kind, x in enumerate(kinds)])
    keys, at = np.unique(keys, return_inverse=True)
    return keys, at.reshape(3, -1), np.diff(found.rows)


def _count(parts: int):
    """Count a block's keys in both models, dealt to ``parts`` ranges of keys."""
    bounds = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)

    def run(block: pa.Table) -> pa.Table:
        docs, wanted = _documents(block)
        keys, at, tokens = _keys(docs)
        target = np.bincount(at.ravel(), np.tile(np.repeat(wanted, tokens), 3), len(keys))
        cuts = np.searchsorted(keys, bounds)
        steps = [_pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(keys, cuts)]
        counts = [[_pack(x) for x in np.split(model, cuts)] for model in (target, np.bincount(at.ravel(), minlength=len(keys)))]
        return pa.table([pa.repeat(block.column("block")[0], parts), pa.array(range(parts), pa.int64()), steps, *counts], ["block", "part", "steps", "target", "background"])

    return run


def _total(counts: pa.Table) -> pa.Table:
    """Answer each block with its keys' counts in all blocks, and with the range's share of the models' sizes."""
    held = [np.cumsum(_unpack(x), dtype=np.uint64) for x in counts.column("steps")]
    keys, at = np.unique(np.concatenate(held), return_inverse=True)
    cuts, is_word = np.cumsum([len(x) for x in held])[:-1], keys & np.uint64(3) == WORD
    answers, sizes = [], [is_word.sum()]
    for model in ("target", "background"):
        total = np.bincount(at, np.concatenate([_unpack(x) for x in counts.column(model)]), len(keys))
        answers.append([_pack(x) for x in np.split(total[at], cuts)])
        sizes.append(total[is_word].sum())
    sizes = [pa.repeat(pa.scalar(int(x)), len(held)) for x in sizes]
    return pa.table([counts.column("block"), counts.column("part"), *answers, *sizes], ["block", "part", "target", "background", "words", "target_words", "background_words"])


def _score(block: pa.Table, totals: pa.Table) -> pa.Table:
    """Score a block's documents by the counts of all others."""
    docs, wanted = _documents(block)
    keys, at, tokens = _keys(docs)
    totals = totals.sort_by("part")
    text = np.repeat(np.arange(len(docs)), tokens)
    _, same, sizes = np.unique(text * len(keys) + at, return_inverse=True, return_counts=True)
    own = sizes[same].reshape(at.shape)
    vocabulary = sum(totals.column("words").to_pylist())

    def loss(model: str, counted: np.ndarray) -> np.ndarray:
        """Loss of each word after the one before it, in a model without the document itself.

        A pair's estimate leans on its second word's, as if seen ``PRIOR`` times.
        """
        held = np.concatenate([_unpack(x) for x in totals.column(model)]).astype(np.int64)[at] - own * counted[text]
        single = (held[WORD] + 1) / (sum(totals.column(f"{model}_words").to_pylist()) + vocabulary - (tokens * counted)[text])
        return -np.log((held[PAIR] + PRIOR * single) / (held[BEFORE] + PRIOR))

    total = np.bincount(text, loss("target", wanted) - loss("background", np.ones(len(docs), bool)), len(docs)) if len(text) else np.zeros(len(docs))
    score = pa.array(total / np.maximum(tokens, 1), mask=tokens == 0)
    return pa.table([docs.column("doc_id"), pa.array(tokens), score], ["doc_id", "n_tokens", "score"])


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Score every document against a model of the ``wanted`` documents.

    Two word-pair models of the same smoothing and vocabulary are counted over
    the whole corpus: the target on documents whose ``doc_id`` is in ``wanted``,
    the background on all. A document is scored by both without its own counts,
    so that one on the list is judged by its likeness to the others and not by
    being there. Returns ``doc_id, n_tokens, score``: the mean over the text's
    words of target loss minus background loss, in nats; lower means closer to
    the wanted text. Texts without words have a null score. With nothing
    wanted, the target is uniform.

    The models grow with the corpus, so no task holds them whole. Documents are
    dealt into blocks. Each block sends its different word pairs and words,
    with their counts, to the ranges of hashes they fall in; each range adds
    them up over all blocks and answers every block with the totals it needs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(False).alias("listed"))
    n_blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    listed = wanted.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("listed"))
    block = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(n_blocks))
    blocks = docs.union(listed.where("doc_id is not null").distinct()).withColumn("block", block)
    counts = blocks.groupBy("block").applyInArrow(_count(n_blocks // 4 + 1), COUNTS)
    totals = counts.groupBy("part").applyInArrow(_total, TOTALS)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_score, "doc_id long, n_tokens long, score double")


def likeness_to_good_documents(spark, data_dir: str) -> DataFrame:
    """Cross-entropy difference of every document, with those labelled good as the target."""
    labels = read_table(spark, data_dir, "labels")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))
