"""How much each filter of a cleaning recipe removes, in every order of filters.

What a filter removes depends on those before it. Each document is reduced to a
mask of the filters it fails, and documents are counted by mask: at most 32 cells
for each part of the corpus. A recursive query then extends prefixes of filters
by one unused letter at a time, carries the filters applied so far as bits, and
compares them with every cell. Its size does not depend on the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimfreq.llm.workspace import Workspace

#: A: under 200 words. B: fewer than half of the words are distinct. C: over 3% capitals.
#: D: has one of the signs #$%&*|. E: an earlier document has the same text.
FILTERS = "ABCDE"
WORD_BREAK = "[ \\t\\n\\x0B\\f\\r]+"

#: Every prefix of filters against every mask. A level has the prefixes of its length and
#: says which cells its last filter removes, which it would have removed but for the
#: filters before it, and which are left.
STEPS = f"""
WITH RECURSIVE steps (prefix, step, applied, bit, mask, kept, removed, redundant) AS (
    SELECT '', 0, 0, 0, mask, true, false, false FROM {{cells}}
    UNION ALL
    SELECT
        concat(prefix, letter), step + 1, applied | more, more, mask,
        mask & (applied | more) = 0,
        mask & more <> 0 AND mask & applied = 0,
        mask & more <> 0 AND mask & applied <> 0
    FROM steps LATERAL VIEW inline(array({", ".join(f"struct('{x}', {1 << i})" for i, x in enumerate(FILTERS))})) letters AS letter, more
    WHERE applied & more = 0
)
SELECT * FROM steps WHERE step > 0
"""


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest (of the text) and mask (of the filters A to D that the
    document fails). A null text counts as empty, a null lang as the part ''."""
    words = F.array_remove(F.split("text", WORD_BREAK), "")
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [
        F.col("words") < 200,
        100 * F.col("distinct_words") < 50 * F.col("words"),
        100 * F.col("capitals") > 3 * F.char_length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return (
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("list", words)
        .withColumns({
            "words": F.size("list").cast("long"),
            "distinct_words": F.size(F.array_distinct("list")).cast("long"),
            "capitals": capitals.cast("long"),
        })
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
    )


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, and the numbers n, good and toxic of documents with that mask.

    Of equal texts, all but one with the smallest doc_id fail filter E; a null id comes
    last. Copies are counted before their smallest id is compared, so a text with very
    many copies is a few rows. Of repeated labels of one id the greatest counts."""
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")
    )
    kinds = ["part", "mask", "good", "toxic"]
    copies = (
        failures(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
        .groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *kinds)
    original = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = F.array(
        F.struct("mask", F.col("original").cast("long").alias("n")),
        F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
    )
    return (
        copies.withColumn("original", original)
        .select("part", "good", "toxic", F.inline(split))
        .where("n > 0")
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the five filters and step, with the documents
    kept after the step, removed by it, redundant (failing its filter, but removed
    before), unique_fails (failing no other filter), good_lost and toxic_lost (removed
    by it and labelled so), and shapley: what its filter removes, summed over all
    orders. An empty table gives no rows."""
    spark = docs.sparkSession
    ws = Workspace(spark, "filter-audit")
    counted = ws.save(cells(docs, labels))
    # at most 32 masks, so one small partition; each level would multiply their number
    steps = ws.save(spark.sql(STEPS, cells=counted.select("mask").distinct().coalesce(1)))

    total = lambda of, when: F.sum(F.when(F.col(when), F.col(of)).otherwise(0))
    by_prefix = (
        counted.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step", "bit")
        .agg(
            total("n", "kept").alias("kept"),
            total("n", "removed").alias("removed"),
            total("n", "redundant").alias("redundant"),
            F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("unique_fails"),
            total("good", "removed").alias("good_lost"),
            total("toxic", "removed").alias("toxic_lost"),
        )
    )
    orders = steps.where(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    starts = orders.select("filter_order", F.explode(F.transform(F.sequence(F.lit(1), F.lit(len(FILTERS))), lambda k: F.substring("filter_order", 1, k))).alias("prefix"))
    return by_prefix.join(F.broadcast(starts), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"),
    )
