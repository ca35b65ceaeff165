"""A convolutional classifier for toxic texts, trained in numpy."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.llm import language
from candleflow.llm.text import blocks, span_hashes, words
from candleflow.sources.tables import read_table

#: Rows of the embedding table, numbers in a row, filter widths in words, filters of each width.
BUCKETS, DEPTH, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 8
#: Bytes of a word's start that are embedded beside the word, for inflected forms.
STEM = 4
#: A text is called toxic from this score on.
CUT = 0.3
#: Steps from 0 to 1 in which scores are counted for the thresholds.
STEPS = 10_000
#: Parts of the training sample, each left out by one classifier.
PARTS = 4

_APART = np.ones(256, bool)
_APART[np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8)] = False
_APART[128:] = False


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows of every word, for the word and for its start, and the texts' bounds."""
    found = words(texts, _APART)
    lower = np.where((found.data >= 65) & (found.data <= 90), found.data + 32, found.data).astype(np.uint8)
    whole = span_hashes(lower, found.starts, found.ends)
    start = span_hashes(lower, found.starts, np.minimum(found.ends, found.starts + STEM))
    half = np.uint64(BUCKETS // 2)
    return np.stack([whole % half, start % half + half], 1).astype(np.int32), found.rows


class Classifier:
    """Hashed word embeddings, filters of several widths, maxima over the text, a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.05, (BUCKETS, DEPTH)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.2, np.float32)
        self.bias = np.float32(-2)

    def _pooled(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedded words, and each filter's maximum over each text with its place (-1: no positive one)."""
        vectors = self.table[ids[:, 0]] + self.table[ids[:, 1]]
        full = np.flatnonzero(np.diff(rows))
        tops = np.zeros((len(rows) - 1, len(self.weights)), np.float32)
        places = np.full(tops.shape, -1)
        for k, width in enumerate(WIDTHS):
            n = len(vectors) - width + 1
            if n < 1 or not len(full):
                continue
            out = np.zeros((len(vectors), FILTERS), np.float32)
            for j in range(width):
                out[:n] += vectors[j : j + n] @ self.filters[k][j]
            for j in range(1, width):  # windows that would run into the next text
                ends = rows[1:][full] - j
                out[ends[ends >= 0]] = np.where((ends[ends >= 0] >= rows[:-1][full][ends >= 0])[:, None], 0, out[ends[ends >= 0]])
            best = np.maximum.reduceat(out, rows[:-1][full], axis=0)
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            tops[full, part] = np.maximum(best, 0)
            at, which = np.nonzero((out == np.repeat(best, np.diff(rows)[full], axis=0)) & (out > 0))
            places[np.searchsorted(rows, at, "right") - 1, k * FILTERS + which] = at
        return vectors, tops, places

    def scores(self, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self._pooled(ids, rows)[1] @ self.weights + self.bias)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 12, batch: int = 64, seed: int = 0) -> None:
        """Adagrad on the logistic loss; only the words at a filter's maximum are changed.

        The first number of each embedding starts at how much oftener its word
        is in toxic texts, so that the filters begin with something to pick.
        """
        counts = np.ones((2, BUCKETS))
        for ids, label in zip(texts, labels):
            counts[int(label), np.unique(ids)] += 1
        share = counts / (2 + np.bincount(labels.astype(int), minlength=2))[:, None]
        self.table[:, 0] = np.maximum(np.log(share[1] / share[0]), 0) / 2
        for part in self.filters:
            part[:, 0] = np.abs(part[:, 0]) + 0.3
        state = {k: np.full_like(v, 0.1) for k, v in (("table", self.table), ("weights", self.weights))} | {"bias": 0.1}
        states = [np.full_like(f, 0.1) for f in self.filters]
        rng = np.random.default_rng(seed)
        for _ in range(rounds):
            order = rng.permutation(len(texts))
            for some in np.array_split(order, max(1, len(order) // batch)):
                rows = np.r_[0, np.cumsum([len(texts[i]) for i in some])]
                ids = np.concatenate([texts[i] for i in some])
                vectors, tops, places = self._pooled(ids, rows)
                wrong = 1 / (1 + np.exp(-(tops @ self.weights + self.bias))) - labels[some]
                back = wrong[:, None] * self.weights * (places >= 0) / len(some)
                change = np.zeros_like(vectors)
                for k, width in enumerate(WIDTHS):
                    text, which = np.nonzero(places[:, k * FILTERS : (k + 1) * FILTERS] >= 0)
                    at, by = places[text, k * FILTERS + which], back[text, k * FILTERS + which]
                    slope = np.zeros_like(self.filters[k])
                    for j in range(width):
                        np.add.at(slope[j].T, which, by[:, None] * vectors[at + j])
                        np.add.at(change, at + j, by[:, None] * self.filters[k][j].T[which])
                    states[k] += slope**2
                    self.filters[k] -= 0.1 * slope / np.sqrt(states[k])
                slope = tops.T @ wrong / len(some) + 1e-4 * self.weights
                state["weights"] += slope**2
                self.weights -= 0.1 * slope / np.sqrt(state["weights"])
                state["bias"] += wrong.mean() ** 2
                self.bias -= np.float32(0.1 * wrong.mean() / np.sqrt(state["bias"]))
                moved = np.flatnonzero(change.any(1))
                for column in ids[moved].T:
                    slope = change[moved]
                    np.add.at(state["table"], column, slope**2)
                    np.add.at(self.table, column, -0.1 * slope / np.sqrt(state["table"][column]))


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The score that parts toxic from clean with the best F1, in the middle of its gap.

    ``toxic`` and ``texts`` count the toxic and all texts of each different score.
    """
    order = np.argsort(-scores)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    at = int(f1.argmax())
    after = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float(np.clip((scores[order[at]] + after) / 2, 0.02, 0.98))


class Model(NamedTuple):
    """A trained classifier with the profiles and thresholds of the languages it met.

    ``parts[i]`` was trained without the texts of part i, so its scores of
    these texts are as good as those of new texts.
    """

    classifier: Classifier
    parts: list[Classifier]
    profiles: language.Profiles
    thresholds: dict[str, float]


def _part() -> Column:
    """The part of a text: equal texts are always left out together."""
    return F.pmod(F.xxhash64(F.col("text").cast("string")), F.lit(PARTS)).alias("part")


def _fit_parts(sample: DataFrame) -> list[Classifier]:
    """Train a classifier without each part of the sample, and at last one on all of it, as tasks of their own."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, rows = features(block.column("text"))
            raw = [ids[a:b].tobytes() for a, b in zip(rows, rows[1:])]
            columns = [block.column("doc_id"), block.column("toxic"), block.column("part"), pa.array(raw, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "toxic", "part", "words"])

    ready = sample.select("doc_id", F.col("toxic").cast("int"), _part(), "text").mapInArrow(prepare, "doc_id long, toxic int, part long, words binary")
    rows = ready.toPandas().sort_values(["doc_id", "toxic", "words"])
    toxic = rows["toxic"].to_numpy(np.float32)
    if len(rows) < 8 or not 0 < toxic.sum() < len(rows):
        return [Classifier() for _ in range(PARTS + 1)]
    spark = sample.sparkSession
    shared = spark.sparkContext.broadcast((rows["words"].to_list(), toxic, rows["part"].to_numpy()))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, toxic, parts = shared.value
        for batch in batches:
            for left_out in batch.column("id").to_pylist():
                classifier, used = Classifier(), np.flatnonzero(parts != left_out)
                if 0 < toxic[used].sum() < len(used):
                    classifier.fit([np.frombuffer(raw[i], np.int32).reshape(-1, 2) for i in used], toxic[used])
                yield pa.record_batch([pa.array([left_out]), pa.array([pickle.dumps(classifier)], pa.binary())], ["id", "model"])

    fitted = spark.range(0, PARTS + 1, 1, PARTS + 1).mapInArrow(fit, "id long, model binary").collect()
    return [pickle.loads(row.model) for row in sorted(fitted, key=lambda row: row.id)]


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = 8000, most_chars: int = 50_000) -> Model:
    """Fit classifier and language profiles on a bounded sample; all thresholds are still ``CUT``.

    The sample is ``most_documents`` labelled rows, those of up to
    ``most_chars`` characters, chosen by a hash of their id. That bounds the
    memory of each training task.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents).checkpoint())
    sample = docs.select("doc_id", "text", "lang").join(chosen, "doc_id").where(F.length("text") <= most_chars).checkpoint()
    *parts, classifier = _fit_parts(sample)
    return Model(classifier, parts, language.learn_profiles(sample), {language.UNKNOWN: CUT})


def raw_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang, raw, unseen`` of every document, from its whole text alone.

    ``raw`` is the classifier's score, ``unseen`` that of the one trained
    without the text. The model's size is fixed, so it is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier, parts, profiles, _ = shared.value
        for block in blocks(batches):
            ids, rows = features(block.column("text"))
            part, unseen = block.column("part").to_numpy(), np.zeros(block.num_rows)
            for i, other in enumerate(parts):
                mine = np.flatnonzero(part == i)
                if len(mine):
                    sizes = np.diff(rows)[mine]
                    bounds = np.r_[0, np.cumsum(sizes)]
                    unseen[mine] = other.scores(ids[np.repeat(rows[mine] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds)
            languages = [profiles.nearest(text.as_py())[0] for text in block.column("text")]
            columns = [block.column("doc_id"), pa.array(languages, pa.string()), pa.array(classifier.scores(ids, rows).astype(np.float64)), pa.array(unseen)]
            yield pa.record_batch(columns, ["doc_id", "lang", "raw", "unseen"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _part())
    return texts.mapInArrow(run, "doc_id long, lang string, raw double, unseen double")


def learn_thresholds(scored: DataFrame, labels: DataFrame, least_toxic: int = 20) -> dict[str, float]:
    """Thresholds from all labelled texts, each scored by a classifier that was trained without it.

    Each language with ``least_toxic`` toxic texts gets a threshold of its own;
    the rest share one over all. Only counts by language and step of the score
    come to the driver.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    steps = scored.join(known, "doc_id").groupBy("lang", F.floor(F.col("unseen") * STEPS).alias("step"))
    counts = steps.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toPandas()
    best = lambda x: best_threshold((x.index.to_numpy() + 0.5) / STEPS, x["toxic"].to_numpy(), x["texts"].to_numpy())
    thresholds = {language.UNKNOWN: CUT}
    if counts["toxic"].sum():
        thresholds[language.UNKNOWN] = best(counts.groupby("step")[["toxic", "texts"]].sum())
    for name, part in counts.groupby("lang"):
        if name != language.UNKNOWN and part["toxic"].sum() >= least_toxic:
            thresholds[name] = best(part.set_index("step"))
    return thresholds


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 8000, most_chars: int = 50_000, least_toxic: int = 20) -> Model:
    """Fit a model on a bounded sample and set its thresholds on all labelled texts."""
    model = fit(docs, labels, most_documents, most_chars)
    return model._replace(thresholds=learn_thresholds(raw_scores(docs, model), labels, least_toxic))


def _at_thresholds(scored: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Scores from 0 to 1 in which every language's threshold lies at ``CUT``."""
    own = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))[F.col("lang")]
    raw, t = F.col("raw"), F.coalesce(own, F.lit(thresholds[language.UNKNOWN]))
    score = F.when(raw < t, CUT * raw / t).otherwise(CUT + (1 - CUT) * (raw - t) / (1 - t))
    return scored.select("doc_id", score.alias("score"), (raw >= t).cast("int").alias("predicted"))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` of every document, from its whole text alone.

    Null and empty texts have the score of a text without words.
    """
    return _at_thresholds(raw_scores(docs, model), model.thresholds)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    labels = labels.where(language.fold("doc_id", 4) != 2)
    # Every text is scored once; the thresholds and the result both come from these scores.
    scored = raw_scores(docs, fit(docs, labels)).checkpoint()
    held_out = F.coalesce(language.fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return _at_thresholds(scored, learn_thresholds(scored, labels)).select("doc_id", held_out, "score", "predicted")
