"""Ranked search against its SQL and against a plain version on odd rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb
import pytest

from candleflow.llm import lexical
from tests.llm.rows import frame, odd, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def ranked(docs, items):
    docs = [(i, Counter(terms(t))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    n_docs, n_terms = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    found = {}
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores += [(-score, i is None, i)] if score else []
        found[item] = [(i, -s) for s, _, i in sorted(scores)[:20]]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    found = sorted(tuple(r) for r in lexical.documents_for_benchmark(spark, data_dir).collect())
    assert found == sorted(con.execute(lexical.RANKED_DOCUMENTS_SQL).fetchall())


def test_odd_rows_ties_and_long_items(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERY_BLOCK", 500)  # several passes over the documents
    monkeypatch.setattr(lexical, "SEARCH_BLOCK", 3000)
    docs = frame(spark, [(i // 2, prose(i // 3, 5 + i % 40, 3000)) for i in range(200)]).union(odd(spark))
    items = {1: prose(3, 30, 3000), 2: "One ONE one", 3: None, 4: "", 5: prose(8, 200, 3000), 6: "Ünïcode 漢字 ab", 7: "none of these zzzzzz"}
    found = {}
    for r in lexical.rank_documents(docs, spark.createDataFrame(list(items.items()) * 2, "item_id long, text string")).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    want = ranked([(r.doc_id, r.text) for r in docs.collect()], items.items())
    for item in items:
        mine = sorted(found.get(item, []))
        assert [r for r, _, _ in mine] == list(range(1, len(mine) + 1)) and [x[1:] for x in mine] == want[item]


def test_empty_tables(spark):
    docs = odd(spark)
    items = spark.createDataFrame([(1, "one word")], "item_id long, text string")
    assert lexical.rank_documents(docs.where("false"), items).collect() == []
    assert lexical.rank_documents(docs, items.where("false")).collect() == []
