"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared in a normal form (lower case, digits as 0, other signs as one
space). Equal ones are a class at once. For others the edit similarity of their
texts decides. It is computed for classes of like length that share one of ten
passages picked by their hash. A passage is three words in a row, and the first words
follow the last, so a changed word leaves all but three passages as they are. Of every
connected group the first occurrence stays, by doc_id and place. Built from DataFrame
functions alone.

In a trial none of 2,100 lines of 5 to 49 words with one word changed was missed.
Where single letters are changed all over a line, a pair can be: 3% of pairs with 6%
of the letters changed and 16% with 10%.

Defined results for odd rows: every document row is returned; a null text stays
null; a text of which all lines go becomes empty; rows that repeat an id and a
text count as one document; lines with few words are never removed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfreq.llm.components import link_buckets
from claimfreq.llm.workspace import Workspace

#: A line longer than this counts as several lines.
LONGEST_LINE = 8000
_LINES = rf"(?s)[^\n]{{1,{LONGEST_LINE}}}\n?|\n"
#: Words in a passage, and how many passages of a line are looked up among other lines.
PASSAGE = 3
LOOKED_UP = 10
#: A passage with fewer letters is looked up only where a line has too few others.
FEW_LETTERS = 11


def lines(text: Column) -> Column:
    """The lines of a text with their line breaks; joined they are the text again."""
    return F.regexp_extract_all(text, F.lit(_LINES), F.lit(0))


def normal_form(line: Column) -> Column:
    spaced = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(spaced, "[1-9]", "0"))


def passages(words: Column) -> Column:
    """Hashes of the ten passages of a line that are looked up. The line is read as a ring of
    words. Passages of short words come last, as many unlike lines share them."""
    ring = F.struct(words.alias("words"), F.concat(words, F.slice(words, 1, PASSAGE - 1)).alias("on"))

    def ranked(line: Column) -> Column:
        def rank(word: Column, i: Column) -> Column:
            run = [word, *[F.get(line["on"], i + k) for k in range(1, PASSAGE)]]
            positive = F.shiftrightunsigned(F.xxhash64(*run), 1)
            return F.when(sum(F.length(w) for w in run) < FEW_LETTERS, positive).otherwise(-positive)

        return F.transform(line["words"], rank)

    return F.slice(F.sort_array(F.array_distinct(F.transform(F.array(ring), ranked)[0])), 1, LOOKED_UP)


def _shared(ws: Workspace, members: DataFrame, bucket: str) -> DataFrame:
    """The members whose bucket holds different nodes."""
    node = F.hash("node")
    several = members.groupBy(bucket).agg(F.min(node).alias("least"), F.max(node).alias("most")).where("least <> most")
    return members.join(ws.save(several.select(bucket)), bucket)


def _buckets(ws: Workspace, seen: DataFrame, similarity: float) -> DataFrame:
    """bucket, node and copies. Two similar lines differ by at most one step in length,
    so each line is put into the buckets of its own step and the next."""
    members = _shared(ws, seen.select("node", "length", F.explode("passages").alias("passage")), "passage")
    step = F.floor(F.log("length") / (1e-9 - math.log(similarity)))
    classes = members.groupBy("passage", "node").agg(F.count("*").alias("copies"), F.min("length").alias("length"))
    stepped = classes.withColumn("step", F.explode(F.array(step, step + 1)))
    return _shared(ws, ws.save(stepped.select(F.xxhash64("passage", "step").alias("bucket"), "node", "copies")), "bucket")


def without_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.9) -> DataFrame:
    """`docs` with repeated lines taken out of the column text; other columns stay."""
    return _deduplicated(docs, min_words, similarity).select(
        *[F.col("new_text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    )


def repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.9) -> DataFrame:
    """doc_id, text without its repeated lines, n_lines and n_removed of each document."""
    return _deduplicated(docs, min_words, similarity).select("doc.doc_id", F.col("new_text").alias("text"), "n_lines", "n_removed")


def _deduplicated(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    ws = Workspace(docs.sparkSession, "line-dedup")
    key = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")]
    worded = (
        docs.select(*key, F.posexplode(F.transform(lines(F.col("text")), lambda line: F.split(normal_form(line), " "))).alias("at", "words"))
        .where(F.size("words") >= min_words)
        .select(
            "id", "text_hash", "at", F.xxhash64("words").alias("node"), F.length(F.array_join("words", " ")).alias("length"), passages(F.col("words")).alias("passages")
        )
    )
    seen = ws.save(worded)
    classes = ws.save(seen.groupBy("node").agg(F.min(F.struct("id", "text_hash", "at")).alias("first"), F.count("*").alias("n")))
    members = ws.save(_buckets(ws, seen, similarity))
    wanted = ws.save(
        members.select("node").distinct().join(classes, "node")
        .groupBy(F.col("first.id").alias("i"), F.col("first.text_hash").alias("t"))
        .agg(F.collect_list(F.struct("node", "first.at")).alias("wanted"))
    )
    texts = ws.save(
        docs.select(*key, "text").join(wanted, F.expr("id <=> i and text_hash = t"))
        .select(F.inline(F.transform(F.array(lines(F.col("text"))), lambda line: F.transform("wanted", lambda w: F.struct(w["node"].alias("node"), line[w["at"]].alias("line"))))[0]))
        .select("node", normal_form(F.col("line")).alias("line"))
        .dropDuplicates(["node"])
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(texts.selectExpr(f"node as {side}", f"line as {side}_line"), side)
        most = f"cast(floor(greatest(length(a_line), length(b_line)) * {1 - similarity:.6f}) as int)"
        near = pairs.where(f"abs(length(a_line) - length(b_line)) <= {most}")
        return near.where(f"levenshtein(a_line, b_line, {most}) >= 0").select("a", "b")

    linked = link_buckets(ws, members, confirm)
    grouped = classes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1").select("component", "kept")
    repeated = ws.save(grouped.select("node", "component").join(kept, "component").select("node", "kept"))
    removed = ws.save(
        seen.select("node", "id", "text_hash", "at").join(repeated, "node")
        .where(~F.struct("id", "text_hash", "at").eqNullSafe(F.col("kept")))
        .groupBy(F.col("id").alias("i"), F.col("text_hash").alias("t"))
        .agg(F.collect_set("at").alias("removed"))
    )
    ws.drop(seen, classes, members, wanted, texts, repeated)
    rebuilt = docs.select(F.struct(*docs.columns).alias("doc"), *key).join(removed, F.expr("id <=> i and text_hash = t"), "left")

    def without_removed(line: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), F.col("removed"))
        return F.array_join(F.transform(left, lambda i: line[i]), "")

    new_text = F.transform(F.array(lines(F.col("doc.text"))), without_removed)[0]
    return rebuilt.select(
        "doc",
        F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(new_text).alias("new_text"),
        F.coalesce(F.regexp_count("doc.text", F.lit(_LINES)), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
