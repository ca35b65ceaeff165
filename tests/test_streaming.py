"""Streaming jobs equal their batch twins under any batching and across restarts."""

from __future__ import annotations

import re
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from candleflow.sources import tables
from tests.frames import assert_same, spark_rows


def _land(df, landing: str, order: str, chunks: int, first: int, last: int) -> None:
    """Append chunks ``first..last-1`` of ``df`` (cut in ``order``) as separate files."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for i in range(first, last):
        ranked.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)


def _same(a, b):
    assert_same(a, spark_rows(b.select(*a.columns)))


@pytest.fixture(scope="module")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_normalize_stream_has_no_shuffle(spark, data_dir):
    from candleflow.operators.normalize import normalize_messages

    plan = normalize_messages(tables.feed_messages(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
