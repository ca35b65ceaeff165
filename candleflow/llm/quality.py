"""Quality rules: short and repetitive texts, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _line_key(line: Column) -> Column:
    """Hash of a line without regard to case and white space."""
    return F.xxhash64(F.lower(F.array_join(_words(line), " ")))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, its hash, and its lines' hashes and word counts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.col("source").cast("string").alias("host"),
        text.alias("text"),
        _words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "").alias("lines"),
    )
    hashed = split.select(
        "*",
        F.when(
            F.size("words") > 2,
            F.transform(F.slice("words", 1, F.size("words") - 2), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
        )
        .otherwise(F.array(F.xxhash64("words")))
        .alias("windows"),
    )
    # Windows that come again lie side by side once sorted by hash. Each step is
    # a column of its own, so that no step is worked out anew for each element.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("sorted", F.when(again, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.coalesce(x["h"] == F.get("sorted", i)["h"], F.lit(False))
    found = ordered.withColumn("found", F.filter("sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)))
    repeated = found.withColumn("repeats", F.array_sort(F.transform("found", lambda x: x["i"])))
    steps = F.transform("repeats", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - x, F.lit(3))))
    return repeated.select(
        "row",
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(_line_key(x).alias("line"), F.size(_words(x)).alias("words"))).alias("lines"),
    )


def frequent_lines(measures: DataFrame, most_documents: int = 10, most_share: float = 0.01) -> DataFrame:
    """Lines of each host that are in more documents than both limits allow.

    Documents with the same text count once, in the host's total too, so a
    text that was copied a thousand times neither turns its own lines into
    boilerplate nor hides those of others.
    """
    held = measures.select("host", "text_hash", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    counts = held.distinct().groupBy("host", "line").agg(F.count("*").alias("n_documents")).where(F.col("n_documents") > most_documents)
    hosts = measures.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("n_all")).withColumnRenamed("host", "of_host")
    return (
        counts.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
        .where(F.col("n_documents") > most_share * F.col("n_all"))
        .select("host", "line", "n_documents")
    )


def quality_verdicts(docs: DataFrame, min_words: int = 50, most_documents: int = 10, most_share: float = 0.01) -> DataFrame:
    """Judge every document by its own text and by the lines it shares with its host.

    Returns ``doc_id``, the counts ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``, ``base_failed`` (under ``min_words`` words,
    or over half of them in repeated 3-word windows), ``kept``,
    ``n_shared_words`` (words in lines above the limits), ``shared_lines``
    (their hashes) and ``text_hash``. A document is depleted, and not kept, if without those
    lines it has under ``min_words`` words or under half of what it had. Null
    texts count as empty; rows without a source form one host. The order of
    lines and of documents has no influence, and repeated rows get the same
    verdict.
    """
    measures = text_measures(docs).checkpoint()
    frequent = frequent_lines(measures, most_documents, most_share)
    frequent = frequent.select(F.coalesce("host", F.lit("")).alias("host"), F.col("host").isNull().alias("no_host"), "line")
    rows = measures.select("row", F.coalesce("host", F.lit("")).alias("host"), F.col("host").isNull().alias("no_host"), F.explode("lines").alias("x"))
    rows = rows.select("row", "host", "no_host", "x.line", "x.words")
    hits = rows.join(frequent, ["host", "no_host", "line"]).groupBy("row").agg(F.sum("words").alias("n_shared_words"), F.collect_set("line").alias("shared_lines"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_shared_words")
    depleted = (F.col("n_shared_words") > 0) & ((left < min_words) | (2 * left < F.col("n_words")))
    return (
        measures.drop("lines", "host")
        .join(hits, "row", "left")
        .withColumn("n_shared_words", F.coalesce("n_shared_words", F.lit(0)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "n_shared_words", "shared_lines", "text_hash",
        )
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Drop the documents that fail, and the lines above the limits from those that stay.

    Columns stay as they are; ``n_chars`` follows the text where lines went.
    Rows that share an id are judged by their own texts, and so are rows
    without one.
    """
    verdicts = quality_verdicts(docs).where("kept").select(
        F.col("doc_id").alias("kept id"), F.col("text_hash").alias("kept hash"), F.col("shared_lines").alias("shared lines")
    )
    joined = docs.select(F.struct("*").alias("doc")).join(
        verdicts.dropDuplicates(["kept id", "kept hash"]),
        F.col("doc.doc_id").eqNullSafe(F.col("kept id")) & (F.xxhash64(F.coalesce(F.col("doc.text").cast("string"), F.lit(""))) == F.col("kept hash")),
    )
    lines = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("shared lines", _line_key(x)))
    text = F.when(F.col("shared lines").isNull(), F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    cut = joined.select("doc", "shared lines", text.alias("cut text"))
    length = F.when(F.col("shared lines").isNull(), F.col("doc.n_chars")).otherwise(F.length("cut text").cast("long")) if "n_chars" in docs.columns else None
    new = {"text": F.col("cut text"), "n_chars": length}
    return cut.select([(new[c] if c in new else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality verdict of every document, with the counts it rests on."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
