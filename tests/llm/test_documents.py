"""Text jobs against brute-force versions, on rows the tests build."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from candleflow.llm import cross_entropy, decontaminate, language, passages, pieces, quality, shards, simhash, toxicity, wrappers
from candleflow.llm.components import connected_components
from tests.llm.rows import frame, odd, prose


def _toxic_words(spark):
    # Made up for the test: toxic documents hold one of two invented swear words.
    texts = {i: prose(i, 60) + (" grumbo " if i % 8 == 0 else " zunkle " if i % 8 == 1 else " ") + prose(-i, 40) for i in range(400)}
    return frame(spark, texts), spark.createDataFrame([(i, int(i % 8 < 2)) for i in texts], "doc_id long, toxic int")


OPERATORS = {
    "quality": quality.quality_verdicts,
    "good": quality.keep_good_documents,
    "pieces": lambda docs: pieces.tokenize(docs),
    "scores": lambda docs: cross_entropy.cross_entropy_difference(docs, docs.where("doc_id < 5")),
    "passages": passages.repeated_passages,
    "cut": lambda docs: passages.cut_passages(docs, passages.repeated_passages(docs)),
    "shards": shards.shuffle_into_shards,
    "language": lambda docs: language.predict_language(docs, language.learn_profiles(docs)),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic")))),
    "leaks": lambda docs: decontaminate.contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "clean": lambda docs: decontaminate.drop_contaminated(docs, docs.where("doc_id = 6").select(F.col("doc_id").alias("item_id"), "text")),
    "groups": simhash.near_duplicates,
    "firsts": simhash.keep_first_of_groups,
    "pages": lambda docs: wrappers.extract_main_text(docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"))),
}
#: What each operator returns for the eleven odd rows.
ODD_ROWS = {
    "quality": 11, "good": 2, "pieces": 11, "scores": 11, "passages": 1, "cut": 11, "shards": 11, "language": 11,
    "toxicity": 11, "leaks": 8, "clean": 10, "groups": 11, "firsts": 6, "pages": 11,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd(spark)
    found = OPERATORS[name](docs).collect()
    if name in ODD_ROWS:
        assert len(found) == ODD_ROWS[name]
    assert OPERATORS[name](docs.where("false")).collect() == []


def test_quality_counts_and_shared_lines(spark):
    line = "All rights reserved by nobody in particular."
    texts = {i: prose(i, 80) + f"\n{line}\n" + prose(-i, 5 * (i % 3)) for i in range(30)}
    texts |= {100 + i: f"{line}\n" * 12 + prose(1000 + i, 20) for i in range(3)}
    texts |= {200 + i: prose(7, 90) for i in range(30)}  # copies of one good text
    found = {r.doc_id: r for r in quality.quality_verdicts(frame(spark, texts)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows, inside = Counter(zip(words, words[1:], words[2:])), set()
        for at in range(len(words) - 2):
            if windows[tuple(words[at : at + 3])] > 1:
                inside |= {at, at + 1, at + 2}
        lines = [x for x in text.split("\n") if x.split()]
        assert found[i][1:6] == (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(inside))
        assert found[i].kept == (not 100 <= i < 200)
    kept = {r.doc_id: r for r in quality.keep_good_documents(frame(spark, texts)).collect()}
    assert line not in kept[1].text and kept[1].n_chars == len(kept[1].text) and kept[205].text == texts[205]


def test_shared_lines_count_in_every_text_that_differs(spark):
    # Every text begins with the same 300 words; a tenth of it is its own.
    shared = "\n".join(prose(7000 + k, 30, 5000) for k in range(10))
    texts = {i: shared + "\n" + prose(i, 30, 5000) for i in range(30)}
    texts |= {100 + i: prose(8000, 90) for i in range(3000)}  # copies of one good text
    found = {r.doc_id: r for r in quality.quality_verdicts(frame(spark, texts)).collect()}
    assert all(found[i].n_shared_words == 300 and not found[i].kept for i in range(30))
    assert all(found[100 + i].kept for i in range(3000))


def test_quality_of_repeated_rows_and_ids(spark):
    line = "All rights reserved by nobody in particular."
    texts = {i: prose(i, 80) + f"\n{line} {line} {line}\n" + prose(1000 + i, 20) for i in range(30)}
    docs = frame(spark, texts)
    once = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    repeated = docs.union(docs.where("doc_id < 3")).union(docs.where("doc_id < 3"))
    assert all(r == once[r.doc_id] for r in quality.quality_verdicts(repeated).collect())
    # One id for a good and a short text, and a good text without an id.
    mixed = docs.union(docs.where("doc_id = 5").withColumn("text", F.lit("too short")))
    mixed = mixed.union(docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    kept = Counter(r.doc_id for r in quality.keep_good_documents(mixed).collect())
    assert kept == Counter([*range(30), None])


def test_pieces_score_best_and_decode_exactly(spark):
    vocabulary = pieces.Vocabulary(pieces.default_model())
    table = {vocabulary.data[vocabulary.offsets[i] :][: vocabulary.lengths[i]].tobytes(): s for i, s in zip(vocabulary.ids, vocabulary.scores)}

    def best(word: bytes) -> float:
        scores = [0.0]
        for end in range(1, len(word) + 1):
            scores.append(max([scores[end - 1] + vocabulary.fallback] + [scores[a] + table[word[a:end]] for a in range(max(0, end - vocabulary.longest), end) if word[a:end] in table]))
        return scores[-1]

    texts = {i: w for i, w in enumerate(["international", "straße", "  deep", "x9x9x9", "漢字かな", "▁", "a" * 300, prose(3, 200)])}
    for r in pieces.tokenize(frame(spark, texts)).collect():
        assert r.restored
        by_id = dict(zip(vocabulary.ids.tolist(), vocabulary.scores))
        got = sum(by_id.get(i, vocabulary.fallback) for i in r.piece_ids)
        assert got == pytest.approx(sum(best(w.encode()) for w in re.findall(r" +[^ ]*", " " + texts[r.doc_id])))


def test_wanted_text_scores_lower(spark):
    texts = {i: prose(i, 100) if i % 2 else " ".join("#%$*|"[(i + k * k) % 5] * 3 for k in range(100)) for i in range(60)}
    docs = frame(spark, texts)
    scores = {r.doc_id: r.score for r in cross_entropy.cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 and doc_id < 30")).collect()}
    assert max(scores[i] for i in texts if i % 2) < min(scores[i] for i in texts if not i % 2)


def test_word_order_tells_wanted_text(spark):
    # The same words in all texts, forwards or backwards; they begin and end alike.
    names = [f"a{x}{y}a" for x in "bcdfg" for y in "bcdfg"]
    texts = {i: " ".join((names[i % 25 :] + names[: i % 25])[:: 1 if i % 2 else -1] * 4) for i in range(60)}
    docs = frame(spark, texts)
    scores = {r.doc_id: r.score for r in cross_entropy.cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 and doc_id < 30")).collect()}
    assert max(scores[i] for i in texts if i % 2) + 0.5 < min(scores[i] for i in texts if not i % 2)


def test_repeated_passages_equal_brute_force(spark):
    shared = [prose(900 + k, n, 5000) for k, n in enumerate((49, 50, 51, 75, 400))]
    texts = {i: " ".join([prose(i, 30 + i, 5000), shared[i % 5], prose(-i, 20, 5000), shared[i * 3 % 5]]) for i in range(1, 40)}
    texts |= {100 + i: texts[5].replace(" ", "  ", i) for i in range(20)}
    line = prose(950, 44, 5000)  # in many documents; only those 150 apart have five more words on each side in common
    texts |= {200 + i: " ".join([prose(3000 + i, 40, 5000), prose(4000 + i % 150, 5, 5000), line, prose(5000 + i % 150, 5, 5000), prose(6000 + i, 40, 5000)]) for i in range(300)}
    first: dict = {}
    for i, text in texts.items():
        for run in zip(*(text.split()[k:] for k in range(50))):
            first.setdefault(run, i)
    got = {i: np.zeros(len(t.split()), bool) for i, t in texts.items()}
    found = passages.repeated_passages(frame(spark, texts))
    for r in found.collect():
        got[r.doc_id][r.start_word : r.end_word] = True
    for i, text in texts.items():
        words, want = text.split(), np.zeros(len(text.split()), bool)
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < i:
                want[at : at + 50] = True
        assert (want == got[i]).all(), i
    cut = {r.doc_id: r.text for r in passages.cut_passages(frame(spark, texts), found).collect()}
    assert all(cut[i].split() == [w for w, gone in zip(t.split(), got[i]) if not gone] for i, t in texts.items())


def test_shards_hold_every_row_once(spark):
    docs = frame(spark, {i: prose(i, 200) for i in range(1000)})
    rows = shards.shuffle_into_shards(docs, n_shards=7, bucket_bytes=50_000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    places = sorted((r.shard, r.slot) for r in rows)
    sizes = Counter(s for s, _ in places)
    assert places == [(s, k) for s in range(7) for k in range(sizes[s])] and max(sizes.values()) - min(sizes.values()) <= 1
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))]
    assert abs(np.corrcoef(order, range(1000))[0, 1]) < 0.2


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    profiles = language.learn_profiles(docs.where("doc_id % 2 = 0"))
    found = language.predict_language(docs.where("doc_id % 2 = 1"), profiles).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert profiles.nearest("123 ...") == profiles.nearest(None) == ("und", 0.0)


def test_toxicity_of_held_out_documents(spark):
    docs, labels = _toxic_words(spark)
    model = toxicity.train(docs, labels.where("doc_id % 3 > 0"))
    found = toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), model).join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.95 * len(found)


def test_thresholds_rest_on_all_labels_outside_the_sample(spark):
    docs, labels = _toxic_words(spark)
    model = toxicity.train(docs, labels, most_documents=80)
    assert "en" in model.thresholds  # the sample itself has about 20 toxic texts


def test_benchmark_items_equal_brute_force(spark):
    items = {i: prose(5000 + i, 8 * i, 3000) for i in range(1, 12)} | {50: "three small words", 51: None, 52: ""}
    texts = {i: prose(i, 300, 3000) + " " + " ".join(items[i % 11 + 1].upper().split()[: 5 + 3 * i]) + ". " + prose(-i, 200, 3000) for i in range(40)}
    texts[99] = "Three, small words!"
    found = decontaminate.contaminated(frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    want = {(i, j) for i, t in texts.items() for j, item in items.items() if shingles(item) and len(shingles(t) & shingles(item)) >= 0.8 * len(shingles(item))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and (99, 50) in want


def test_near_duplicates_equal_brute_force(spark):
    texts = {i: prose(i // 4, 300).replace("a", "o", i % 4) for i in range(80)} | {200: None, 201: "", 202: " "}

    def simple(text):
        words = re.sub("[A-Z]", lambda x: x[0].lower(), text or "").split()
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = {i: simple(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in range(10):
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: (prints[i], group[i]) for i in texts}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(None, prose(1, 90)), (None, prose(2, 90)), (7, prose(2, 90)), (5, prose(2, 90)), (5, prose(2, 90)), (9, prose(3, 90)), (9, prose(4, 90))]
    kept = simhash.keep_first_of_groups(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([rows[0], rows[3], rows[5], rows[6]])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_wrappers_find_the_article_without_its_tag(spark):
    # Made-up pages of one host, without an article element.
    page = "<html><body><div class=top>My site</div><nav><a>Home</a></nav><div class=text><h1>{0}</h1>{1}<h6>Read more</h6></div><div class='comments'>nice</div><footer>&copy; us</footer><script>a<b</script>"
    rows = [(i, f"https://Site.example/{i}", page.format(f"Title {i}", "".join(f"<p>Part&nbsp;{k} of\n <b>p</b>age {i} &amp; so on" for k in range(1 + i % 4)))) for i in range(9)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: " ".join([f"Title {i}", *(f"Part {k} of page {i} & so on" for k in range(1 + i % 4))]) for i in range(9)}
    article = "<header>x</header><article><h1>A</h1><p>b<i>c</i><div class=ad>buy</div><p>d</article><aside>e</aside>"
    assert wrappers.main_text(article, []) == "A bc d"


def test_deeply_nested_pages_keep_adverts_out():
    # A made-up page whose elements all open below many others.
    deep = "<div>" * 60 + "<nav>Home</nav><p>Teaser</p><article><h1>A</h1><div class=ad>buy</div><p>b</p><div class=comments><p>nice</p></div></article>"
    assert wrappers.main_text(deep, []) == "A b"


def test_wrappers_choose_the_text_within_articles(spark):
    # Made-up pages of one host: a box in every article, teasers as further articles, one page copied.
    page = "<body><main><article><h1>Title {0}</h1><div class=box>Get our app</div><p>{1}</p></article><article><p>More on {0}</p></article></main>"
    texts = {i: prose(i, 40) for i in range(6)}
    rows = [(i, "https://a.example/", page.format(i, text)) for i, text in texts.items()]
    extra = page.format(9, prose(9, 40) + "</p><table><tr><td>Only here</table><p>")
    rows += [(k, "https://a.example/", extra) for k in range(10, 30)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i} {text}" for i, text in texts.items())
    assert all(found[k] == f"Title 9 {prose(9, 40)} Only here" for k in range(10, 30))


def test_signs_without_letters_have_no_language():
    assert len(language.ranked("² ½ ①② 12 _")) == 0 and len(language.ranked("²a")) > 0


def test_benchmark_items_that_share_an_id(spark):
    texts = {1: prose(1, 100), 2: prose(2, 300)}
    items = spark.createDataFrame([(7, texts[1][:150]), (7, prose(9, 90)), (7, prose(2, 300))], "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]


def test_benchmark_search_shuffles_texts_not_word_arrays(spark):
    """The join of documents with their candidates splits texts only after the shuffle."""
    docs = frame(spark, {k: prose(k, 80) for k in range(5)})
    found = decontaminate.contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = max(k for k, line in enumerate(plan) if "Join Inner, (doc_id" in line)
    depth = plan[at].index("Join")
    below = list(itertools.takewhile(lambda line: re.search(r"\w", line).start() > depth, plan[at + 1 :]))
    assert below and not any("split(" in line for line in below)


def test_texts_that_share_an_id_stay_whole(spark):
    shared = prose(77, 80, 5000)
    rows = [(1, prose(1, 30) + " " + shared), (2, prose(2, 30) + " " + shared), (3, prose(3, 200) + " " + shared), (3, "short one")]
    docs = frame(spark, rows)
    cut = sorted((r.doc_id, len(r.text.split())) for r in passages.cut_passages(docs, passages.repeated_passages(docs)).collect())
    assert cut == [(1, 110), (2, 30), (3, 2), (3, 280)]


def test_class_names_and_short_articles():
    # Made-up pages: names that only sound like adverts, and a short second article beside a teaser.
    page = "<body class='single has-sidebar'><div class='sidebar'><article><p class='social-history'>A b.</p><div class='comment-list'>nice</div><p class=site-footer>c</p></article></div></body>"
    assert wrappers.main_text(page, []) == "A b."
    long = "word " * 100
    page = f"<article><p>{long}</p></article><article><h2>B</h2><p>Short but told.</p></article><article><a href=x>More to read.</a></article>"
    assert wrappers.main_text(page, []) == f"{long}B Short but told."


def test_headings_that_articles_share_stay(spark):
    page = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{1}</p></article>"
    rows = [(i, "https://food.example/", page.format(i, prose(i, 30))) for i in range(8)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Dish {i} Ingredients {prose(i, 30)}" for i in range(8)}


def test_many_short_texts_hold_no_passage(spark):
    assert passages.repeated_passages(frame(spark, {i: prose(1, 45) for i in range(20)})).collect() == []


def test_scores_leave_the_document_out(spark):
    # Made-up texts of three phrases in random order; wanted texts have one that others lack.
    def text(i):
        rng = np.random.default_rng(i)
        return " ".join(rng.choice(["kind words here", "b c d", "x y" if i % 2 else "never mind that"]) for _ in range(4 + i % 5))

    texts = {i: text(i) for i in range(40)}
    wanted = {i for i in texts if i % 2 and i < 20}
    pairs = {i: list(zip([None, *t.split()], t.split())) for i, t in texts.items()}
    vocabulary = len({w for t in texts.values() for w in t.split()})

    def loss(i, members):
        held = [p for j in members if j != i for p in pairs[j]]
        both, before, after = Counter(held), Counter(p[0] for p in held), Counter(p[1] for p in held)
        single = lambda w: (after[w] + 1) / (len(held) + vocabulary)
        return -sum(np.log((both[p] + 5 * single(p[1])) / (before[p[0]] + 5)) for p in pairs[i]) / len(pairs[i])

    docs = frame(spark, texts)
    found = {r.doc_id: r.score for r in cross_entropy.cross_entropy_difference(docs, docs.where(F.col("doc_id").isin(list(wanted)))).collect()}
    assert all(found[i] == pytest.approx(loss(i, wanted) - loss(i, texts)) for i in texts)
    listed, alike, others = ([found[i] for i in texts if x(i)] for x in (lambda i: i in wanted, lambda i: i % 2 and i >= 20, lambda i: i % 2 == 0))
    assert abs(np.median(listed) - np.median(alike)) < 0.15 < np.median(others) - np.median(alike)


def test_scores_are_the_same_in_many_blocks(spark, monkeypatch):
    docs = frame(spark, {i: prose(i, 20 + i) for i in range(100)})

    def scores():
        return {r.doc_id: r.score for r in cross_entropy.cross_entropy_difference(docs, docs.where("doc_id % 3 = 1")).collect()}

    whole = scores()
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 2000)
    assert scores() == pytest.approx(whole)


def _shuffle_files(spark) -> dict:
    """Size of every shuffle file on disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [files.apply(i) for i in range(files.size())]
    return {f.getName(): f.length() for f in files if f.getName().startswith("shuffle")}


def test_scores_shuffle_under_four_times_the_texts(spark):
    texts = {i: prose(i, 400, 20_000) for i in range(1000)}
    docs, before = frame(spark, texts), _shuffle_files(spark)
    scores = cross_entropy.cross_entropy_difference(docs, docs.where("doc_id % 2 = 1"))
    assert scores.count() == len(texts)
    written = sum(size for name, size in _shuffle_files(spark).items() if name not in before)
    assert written < 4 * sum(map(len, texts.values()))


def test_passages_leave_no_shuffle_files_of_suffixes(spark):
    docs, before = frame(spark, {i: prose(i % 30, 200) for i in range(60)}), _shuffle_files(spark)
    found = passages.repeated_passages(docs)
    assert not _shuffle_files(spark).keys() - before.keys()
    assert found.count() == 30


def test_toxicity_job_returns_every_document_once(spark, tmp_path):
    docs, labels = _toxic_words(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(400))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) for r in found)
    held_out = [r for r in found if r.held_out]
    assert sum(r.predicted == (r.doc_id % 8 < 2) for r in held_out) >= 0.95 * len(held_out)


def test_shuffle_files_are_deleted_while_the_pipeline_runs(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a made-up text")], "doc_id LONG, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    before, seen = spark.conf.get(corpus_pipeline.SHUFFLE_CLEANUP), []

    def stage(spark, docs, data_dir):
        seen.append(spark.conf.get(corpus_pipeline.SHUFFLE_CLEANUP))
        return docs.repartition(2, "doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stage), ("second", stage)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert seen == ["true", "true"] and spark.conf.get(corpus_pipeline.SHUFFLE_CLEANUP) == before
