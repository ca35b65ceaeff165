"""The packed decimal order keys sort exactly like the pairs they encode."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from candleflow.functions.ordering import long_then_int, time_then_long

EPOCH = dt.datetime(1970, 1, 1)

micros = st.integers(min_value=0, max_value=4_000_000_000_000_000)
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)
ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
majors = st.integers(min_value=-(10**17), max_value=10**17)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(micros, longs), min_size=2, max_size=40))
def test_time_then_long_orders_like_the_pair(spark, pairs):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [(i, EPOCH + dt.timedelta(microseconds=m), s) for i, (m, s) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i INT, ts TIMESTAMP, seq BIGINT")
    got = [r["i"] for r in df.orderBy(time_then_long(df.ts, df.seq), "i").collect()]
    expected = [i for i, _ in sorted(enumerate(pairs), key=lambda p: (p[1][0], p[1][1], p[0]))]
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(majors, ints), min_size=2, max_size=40))
def test_long_then_int_orders_like_the_pair(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i INT, a BIGINT, b INT")
    got = [r["i"] for r in df.orderBy(long_then_int(df.a, df.b), "i").collect()]
    expected = [i for i, _ in sorted(enumerate(pairs), key=lambda p: (p[1][0], p[1][1], p[0]))]
    assert got == expected
