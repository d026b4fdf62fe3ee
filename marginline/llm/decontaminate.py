"""Benchmark decontamination: find documents that repeat passages of benchmark items.

An item is cut into windows of consecutive words. A document contains a window only if it contains the
window's rarest word, so that one word per window is all the join has to look for: the window's
necessary prefix under an order by rarity. A matching word fixes where the window would start; windows that
would begin before the text or end after it are dropped by position and length, the rest are compared word
for word. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 20  # a document is contaminated if at least one word in this many is hit
SMALL_TABLE_ROWS = 200_000  # windows of about 200 bytes each: tens of megabytes at most


def word_array(text: Column) -> Column:
    """Lower-cased (A-Z) words: runs of ASCII letters, digits and all non-ASCII characters.

    ``lower`` would also change letters outside A-Z, so only all-ASCII texts take that faster way.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def lookup_marker(windows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """``F.broadcast`` if the windows are few enough for tables made from them to be sent to every
    executor; otherwise the tables are left as they are and Spark chooses the join."""
    return F.broadcast if windows.count() <= SMALL_TABLE_ROWS else lambda table: table


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window: its words and the sorted ids of the items that hold it.

    An item shorter than a window is one window; an item without words has none.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), word_array(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    return (
        words.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, WINDOW_WORDS))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def rarity_keys(windows: DataFrame, doc_words: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Windows by their rarest word, counted over all documents: ``key`` and an array of
    (offset of the key in the window, window, items)."""
    places = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    vocabulary = places.select("word").distinct()
    # The outer form keeps Spark from splitting every text twice to filter out empty arrays first.
    counts = doc_words.select(F.explode_outer("words").alias("word")).join(small(vocabulary), "word").groupBy("word").count()
    ranked = places.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"),
        F.first("items").alias("items"),
    )
    return ranked.groupBy(F.col("rarest.word").alias("key")).agg(
        F.collect_list(F.struct("rarest.offset", "window", "items")).alias("candidates")
    )


def covered_words(spans: Column) -> Column:
    """Words covered by a sorted array of (begin, end) spans, overlaps counted once."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        spans,
        start,
        lambda a, s: F.struct(
            (a["total"] + F.greatest(s["end"] - F.greatest(s["begin"], a["reach"]), F.lit(0))).alias("total"),
            F.greatest(s["end"], a["reach"]).alias("reach"),
        ),
        lambda a: a["total"],
    )


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document id: n_words, n_hit (words inside any occurrence of an item's window),
    item_ids (sorted as strings) and contaminated.

    Null, empty and wordless texts have no words and are clean. Rows that repeat an id count as one
    document, hit wherever one of them is. An empty ``items`` leaves every document clean.
    """
    words = docs.select(F.col(id_col).alias("doc"), word_array(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    windows = item_windows(items)
    small = lookup_marker(windows)
    keys = rarity_keys(windows, words, small)
    # Each document keeps its first word's row even without a match, so that one pass also counts its words.
    places = words.select("doc", "words", F.posexplode_outer("words").alias("at", "key"))
    matched = places.join(small(keys), "key", "left").where("candidates is not null or at is null or at = 0")
    begin = F.col("at") - F.col("c.offset")
    length = F.size("c.window")
    fits = (begin >= 0) & (begin + length <= F.size("words"))
    same = F.slice("words", F.greatest(begin, F.lit(0)) + 1, length) == F.col("c.window")
    hits = (
        matched.select("doc", "words", "at", F.explode_outer("candidates").alias("c"))
        .select(
            "doc",
            F.size("words").cast("long").alias("n"),
            F.when(fits & same, F.struct(begin.alias("begin"), (begin + length).alias("end"))).alias("span"),
            F.when(fits & same, F.col("c.items")).alias("items"),
            "at",
        )
        .where("span is not null or at is null or at = 0")
    )
    found = hits.groupBy("doc").agg(
        F.max("n").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )
    n_hit = covered_words(F.col("spans")).cast("long")
    return found.select(F.col("doc").alias(id_col), "n_words", n_hit.alias("n_hit"), "item_ids").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words"))
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
