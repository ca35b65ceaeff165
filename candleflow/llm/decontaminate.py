"""Find benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.session import checkpoint_and_tidy
from candleflow.sources.tables import read_table


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, n: int, one) -> Column:
    """``one`` of every ``n`` words in a row; a shorter text is one shingle, an empty one has none."""
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(1))), lambda _, i: one([F.get(words, i + k) for k in range(n)]))
    return F.when(F.size(words) > 0, runs)


def _hash(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def _joined(words: list[Column]) -> Column:
    return F.concat_ws(" ", *words)


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Find documents that hold at least a share ``containment`` of an item's word shingles.

    Returns ``doc_id, item_id, n_shingles`` (distinct ones of the item),
    ``n_found`` and ``containment``, one row for each such pair.

    Similarity of whole sets can't find a short item in a long document, so
    the search asks for containment. Items are partitioned by their number of
    shingles. A document that holds enough of an item of size n lacks at most
    a fifth of it, so one of the item's smallest ``n - ceil(0.8 n) + 1``
    shingle hashes must be in the document: that many make the item's MinHash
    signature, and no match is missed. Documents with fewer shingles than a
    size class needs are passed over. Every candidate is then verified on the
    shingles' words themselves.

    Texts compare by lower-cased letters and digits. An item of fewer words
    than a shingle matches only documents that are equal to it. Null and empty
    texts match nothing, and neither do rows without an id. Of several texts
    with one ``item_id`` the one that the document holds most of counts.
    """
    items = items.where("item_id is not null").select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.select("item_id", F.xxhash64("words").alias("item_text"), F.array_distinct(_shingles(F.col("words"), shingle_words, _joined)).alias("item"), F.array_sort(F.array_distinct(_shingles(F.col("words"), shingle_words, _hash))).alias("hashes"))
    items = items.withColumn("needed", F.ceil(F.size("item") * F.lit(containment) - 1e-9).cast("int"))
    signatures = items.select("item_id", "item_text", "needed", F.explode(F.slice("hashes", 1, F.size("hashes") - F.col("needed") + 1)).alias("hash")).checkpoint()

    texts = docs.where("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words"))
    # The array is a column of its own, so that exploding it doesn't copy the words to every row; the
    # outer form keeps Spark from adding a filter that works the array out a second time.
    sized = texts.select("doc_id", (F.size("words") - shingle_words + 1).alias("most"), _shingles(F.col("words"), shingle_words, _hash).alias("hashes"))
    hashed = sized.select("doc_id", "most", F.explode_outer("hashes").alias("hash"))
    found = hashed.join(signatures, "hash").where(F.greatest("most", F.lit(1)) >= F.col("needed"))
    # Candidates grow with the documents, so they are met by a shuffle at every size.
    candidates = found.select("doc_id", "item_id", "item_text").distinct().checkpoint().hint("merge")

    # Whole texts meet the candidates and are split afterwards: their word arrays would take twice the shuffle.
    pairs = docs.select("doc_id", "text").join(candidates, "doc_id").select("doc_id", "item_id", "item_text", _words(F.col("text")).alias("words")).select("doc_id", "item_id", "item_text", _shingles(F.col("words"), shingle_words, _joined).alias("doc"))
    held = pairs.join(items, ["item_id", "item_text"]).select(
        "doc_id", "item_id", "item_text", "needed", F.size("item").alias("n_shingles"), F.size(F.array_intersect("item", "doc")).alias("n_found")
    )
    # The filter stands after the aggregation: before it, Spark would move it down and split texts for each shingle.
    counts = held.groupBy("doc_id", "item_id", "item_text").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"), F.max("needed").alias("needed"))
    share = (F.col("n_found") / F.col("n_shingles")).alias("containment")
    best = F.max(F.struct(share, "n_shingles", "n_found")).alias("best")
    return counts.where("n_found >= needed").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_shingles", "best.n_found", "best.containment")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leave out the documents that hold a benchmark item; columns stay as they are."""
    found = checkpoint_and_tidy(contaminated(docs, items).select("doc_id").distinct())
    return docs.join(found.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Benchmark items found in the document table."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
