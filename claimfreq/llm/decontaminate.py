"""Find and remove documents that repeat passages of benchmark items.

The word windows of all benchmark items form a small table that is broadcast by
hash; every window of every document is looked up in it, and the words of each
hit are compared before it counts. Built from DataFrame functions alone.

Defined results for odd rows: a null or wordless text has no words and no hits;
an item without words has no windows; a document row that repeats an id and a
text gets the same result as its twin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many benchmark windows are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _windows(size: int) -> Column:
    """Position and hash of each run of `size` words of the column `words`."""
    last = F.size("words") - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(F.slice("words", i + 1, size))))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """item_id, length, hash and passage (its words) of every distinct window. An
    item with fewer than `size` words, but some, is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(size)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    runs = items.withColumn("at", starts).withColumn("passage", F.slice("words", F.col("at"), F.col("length")))
    return runs.select("item_id", "length", F.xxhash64("passage").alias("hash"), "passage").distinct()


def measured(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """For each row of `docs`: doc (the row itself), n_words, n_hit (words inside
    any occurrence of a window) and items (the distinct items that occur)."""
    windows = benchmark_windows(benchmark, size).persist()
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    key = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")]
    texts = docs.select(*key, words(F.col("text")).alias("words"))
    found = None
    for length in lengths:
        at = texts.select("id", "text_hash", F.posexplode(_windows(length)).alias("at", "hash"))
        hits = at.join(windows.where(F.col("length") == length), "hash").select("id", "text_hash", "at", "length", "item_id", "passage")
        found = hits if found is None else found.unionAll(hits)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), *key)
    if found is None:
        none = F.array().cast("array<string>")
        return whole.select("doc", F.size(words(F.col("doc.text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), none.alias("items"))

    by_doc = found.groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        F.collect_set(F.struct("at", "length", "item_id", "passage")).alias("hits")
    )
    joined = whole.join(by_doc, F.expr("id <=> hit_id and text_hash = hit_hash"), "left")
    checked = joined.select("doc", words(F.col("doc.text")).alias("words"), F.coalesce("hits", F.array()).alias("hits")).select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.expr("array_sort(filter(hits, x -> slice(words, x.at + 1, x.length) = x.passage))").alias("hits"),
    )
    covered = F.expr(
        """aggregate(hits, struct(0L as n, 0L as upto),
            (a, x) -> struct(a.n + greatest(0L, x.at + x.length - greatest(a.upto, cast(x.at as long))) as n,
                             greatest(a.upto, cast(x.at + x.length as long)) as upto),
            a -> a.n)"""
    )
    return checked.select("doc", "n_words", covered.alias("n_hit"), F.expr("array_distinct(transform(hits, x -> x.item_id))").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, items (sorted as strings) and contaminated of each document."""
    return measured(docs, benchmark, size).select(
        "doc.doc_id", "n_words", "n_hit", F.array_sort("items").alias("items"), (F.col("n_hit") > 0).alias("contaminated")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of `docs` in which no window of a benchmark item occurs."""
    return measured(docs, benchmark, size).where("n_hit = 0").select("doc.*")
