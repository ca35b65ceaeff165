"""Made-up documents for the tests of the text jobs, odd rows included."""

from __future__ import annotations

import random

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "shard string, slot string, kept string, fingerprint string, piece_ids string, row string, doc string, words string, host string, spans string"
)


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(2 + k % 6)) for k in (rng.randrange(vocabulary) for _ in range(n)))


def frame(spark, texts: dict | list):
    """Documents with columns whose names clash with those that the jobs make."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), *"abcdefghij") for i, t in rows], SCHEMA)


def odd(spark):
    """Null, empty, blank, very long and repeated texts, a repeated row, a row of nulls."""
    long = prose(1, 60_000)
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, long), (6, "one"), (7, "Ünïcode ▁ 漢字 \U0001f600 a  b\r\n\r\nc"), (8, "x" * 70_000), (8, "x" * 70_000), (9, "the same line\n" * 500)]
    return frame(spark, texts).union(spark.createDataFrame([(None,) * 15], SCHEMA))
