"""SentencePiece vocabularies: best-scoring segmentation of whole texts, and back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleflow.llm.text import SpanHashes, blocks, span_hashes, utf8
from candleflow.sources.tables import read_table

SPACE = 32
#: Byte positions whose piece scores are held at once.
CELLS = 1 << 17


def _gather(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of ragged rows laid end to end: ``counts[i]`` from ``offsets[i]`` on."""
    ends = np.cumsum(counts)
    return np.repeat(offsets - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Vocabulary:
    """Pieces of a SentencePiece model, laid out for lookups by hash.

    The model's word mark counts as a space. A unigram model's scores are log
    probabilities. Other models only rank their pieces; for them a piece's
    probability falls as one over its rank, as word frequencies do.
    Bytes that no piece covers become byte pieces, so every text can be coded.
    """

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = model.get_piece_size()
        self.bytes = np.full(256, model.unk_id(), np.int32)
        texts, ids = [b""] * size, []
        for i, piece in enumerate(model.id_to_piece(list(range(size)))):
            if model.is_byte(i):
                texts[i] = bytes([int(piece[3:5], 16)])
                self.bytes[texts[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = piece.replace("▁", " ").encode()
                ids.append(i)
        scores = np.array(model.get_score(ids), np.float64)
        if np.array_equal(scores, np.round(scores)):
            often = 1 / (1 + scores.max() - scores)
            scores = np.log(often / often.sum())
        self.lengths = np.array([len(x) for x in texts])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.longest = int(self.lengths[ids].max())
        self.alone = np.ones(256, bool)
        self.alone[np.frombuffer(b"".join(texts[i] for i in ids), np.uint8)] = False
        self.fallback = scores.min() - 10
        ids = np.array(ids)
        keys = span_hashes(self.data, self.offsets[ids], self.offsets[ids] + self.lengths[ids])
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], ids[order].astype(np.int32), scores[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    def _matches(self, hashes: SpanHashes, starts: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces that end at ``low + 1`` to ``high`` bytes in each word, by length."""
        widest = min(self.longest, high)
        scores = np.full((high - low, len(starts), widest), -np.inf)
        ids = np.zeros(scores.shape, np.int32)
        for length in range(1, widest + 1):
            ends = np.arange(max(low + 1, length), high + 1)
            to = ends[:, None] + starts
            keys = hashes(to - length, to)
            end, word = np.nonzero(self.seen[keys >> np.uint64(44)])
            keys = keys[end, word]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            end, word, at = end[hit] + ends[0] - low - 1, word[hit], at[hit]
            scores[end, word, length - 1], ids[end, word, length - 1] = self.scores[at], self.ids[at]
        return scores, ids

    def _best(self, data: np.ndarray, hashes: SpanHashes, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of equal length at once: all pieces in order, and how many each word has."""
        n = len(starts)
        best = np.full((size + 1, n), -np.inf)
        best[0] = 0
        length, piece = np.ones((size + 1, n), np.int32), np.empty((size + 1, n), np.int32)
        each = np.arange(n)
        for low in range(0, size, step := max(1, CELLS // n)):
            high = min(size, low + step)
            scores, ids = self._matches(hashes, starts, low, high)
            for end in range(low + 1, high + 1):
                widest = min(end, scores.shape[2])
                total = scores[end - low - 1, :, :widest] + best[end - widest : end][::-1].T
                back = total.argmax(1)
                top = total[each, back]
                spare = best[end - 1] + self.fallback
                plain = top < spare
                best[end] = np.where(plain, spare, top)
                length[end] = np.where(plain, 1, back + 1)
                piece[end] = np.where(plain, self.bytes[data[starts + end - 1]], ids[end - low - 1, each, back])
        out = np.full((size, n), -1, np.int32)
        at = np.full(n, size)
        for step in range(size - 1, -1, -1):
            on = np.flatnonzero(at)
            if not len(on):
                break
            out[step, on] = piece[at[on], on]
            at[on] -= length[at[on], on]
        out = out.T
        return out[out >= 0], (out >= 0).sum(1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of every text; null stays null, an empty text has none."""
        raw, bounds = utf8(texts)
        full = np.diff(bounds) > 0
        data = np.insert(raw, bounds[:-1][full], SPACE)
        bounds = bounds + np.r_[0, np.cumsum(full)]
        opens = data == SPACE
        opens[1:] &= data[:-1] != SPACE
        alone = self.alone[data]
        opens |= alone
        opens[1:] |= alone[:-1]
        opens[bounds[:-1][full]] = True
        starts = np.flatnonzero(opens)
        ends = np.r_[starts[1:], len(data)][: len(starts)]
        _, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        sizes, hashes = (ends - starts)[one], SpanHashes(data)
        counts, offsets, pieces, total = np.zeros(len(one), np.int64), np.zeros(len(one), np.int64), [], 0
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
            size = int(sizes[group[0]])
            for part in np.array_split(group, -(-len(group) * size // CELLS)):
                if len(part):
                    found, counts[part] = self._best(data, hashes, starts[one[part]], size)
                    offsets[part] = total + np.cumsum(counts[part]) - counts[part]
                    pieces.append(found)
                    total += len(found)
        flat = np.concatenate([*pieces, np.zeros(0, np.int32)])[_gather(offsets[which], counts[which])]
        upto = np.r_[0, np.cumsum(counts[which])][np.searchsorted(starts, bounds)]
        return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(flat), mask=texts.is_null())

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts that piece ids stand for; null stays null."""
        bounds = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
        ids = pieces.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
        data = self.data[_gather(self.offsets[ids], self.lengths[ids])]
        ends = np.r_[0, np.cumsum(self.lengths[ids])][bounds - bounds[0]]
        first = ends[:-1][np.diff(ends) > 0]
        first = first[data[first] == SPACE]
        data = np.delete(data, first)
        ends = (ends - np.searchsorted(first, ends)).astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return pa.array([None if gone.as_py() else bytes(x.as_py()).decode("utf-8", "replace") for x, gone in zip(texts, pieces.is_null())], pa.string())


def _mapped(frame: DataFrame, model_file: str, new: str, kind: T.DataType, step) -> DataFrame:
    # A vocabulary has as many rows as its model has pieces, whatever the corpus.
    shared = frame.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    names = [c for c in frame.columns if c != new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from step(shared.value, batch.select(names))

    schema = T.StructType([*frame.select(*[F.col(f"`{c}`") for c in names]).schema, T.StructField(new, kind)])
    return frame.mapInArrow(run, schema)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the best-scoring pieces of each whole ``text``.

    Other columns stay; an existing ``piece_ids`` is replaced. Null texts have
    null ids, empty ones an empty list.
    """

    def step(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks([batch]):
            ids = vocabulary.encode(block.column("text").cast(pa.string()))
            yield pa.record_batch([*block.columns, ids], [*block.schema.names, "piece_ids"])

    return _mapped(docs, model_file, "piece_ids", T.ArrayType(T.IntegerType()), step)


def decode(coded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for; other columns stay."""

    def step(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = vocabulary.decode(part.column("piece_ids"))
            yield pa.record_batch([*part.columns, texts], [*part.schema.names, "decoded"])

    return _mapped(coded, model_file, "decoded", T.StringType(), step)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored`` of every document.

    ``restored`` tells that decoding the ids gives the text back exactly; it
    is null for a null text.
    """
    model_file = model_file or default_model()
    coded = encode(docs.select("doc_id", F.col("text").cast("string")), model_file)
    return decode(coded, model_file).select("doc_id", "piece_ids", F.when(F.col("piece_ids").isNotNull(), F.size("piece_ids")).alias("n_pieces"), (F.col("decoded") == F.col("text")).alias("restored"))


def document_pieces(spark, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return tokenize(read_table(spark, data_dir, "documents"))
