"""How predictable each document is from all others, by a stupid-backoff model.

Word pairs are counted over the whole corpus in a table partitioned by hash and
joined to the pairs of every document. A pair that other documents also have
scores its count there over the count of its first word; any other pair scores
0.4 times the share of its second word, where a word that no other document has
counts as half a word. A document's own words are left out of all these counts, so
it never helps to predict itself. The logs are summed per document.

Defined results for odd rows: a text without words has no score (null) and
n_words 0; rows that repeat an id and a text are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfreq.llm.wordhash import NOT_SPACE, mix, word_hashes
from claimfreq.llm.workspace import Workspace

BACKOFF = 0.4
#: Stands before the first word of a text.
START = 0


def _own(values: np.ndarray) -> np.ndarray:
    """How often each value occurs among all."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[which]


def _pairs(batches) -> Iterator[pa.RecordBatch]:
    """Distinct word pairs of each text with the text's own numbers of the pair, of its
    first and second word and of all words."""
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            words, begins = word_hashes(batch["text"], NOT_SPACE)
            before = np.concatenate((words[:1], words[:-1]))
            before[begins[:-1][np.diff(begins) > 0]] = START
            pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
            for doc, a, b in zip(batch["row"].to_pylist(), begins[:-1], begins[1:], strict=True):
                if b > a:
                    keys, first, n = np.unique(pair[a:b], return_index=True, return_counts=True)
                    columns = [np.full(len(keys), doc), before[a:b][first].view(np.int64), words[a:b][first].view(np.int64), n]
                    columns += [_own(before[a:b])[first], _own(words[a:b])[first], np.full(len(keys), b - a)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["row", "before", "word", "n", "own_before", "own_word", "own_all"])


def scores(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, log_score (sum over its words) and mean_log_score of each row."""
    ws = Workspace(docs.sparkSession, "lm-score")
    rows = ws.save(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    pairs = rows.select("row", "text").mapInArrow(_pairs, "row long, before long, word long, n long, own_before long, own_word long, own_all long")
    counts = ws.save(pairs.groupBy("before", "word").agg(F.sum("n").alias("count")))
    total = F.lit(counts.agg(F.sum("count")).first()[0] or 1)
    first = counts.groupBy("before").agg(F.sum("count").alias("before_count"))
    second = counts.groupBy("word").agg(F.sum("count").alias("word_count"))
    pair = F.xxhash64("before", "word").alias("pair")
    model = (
        counts.join(first, "before").select(pair, "word", "count", "before_count").join(second, "word")
        .select("pair", "count", "before_count", "word_count")
    )
    elsewhere = F.greatest(F.col("word_count") - F.col("own_word"), F.lit(0.5)) / F.greatest(total - F.col("own_all"), F.lit(1))
    log_score = F.when(
        F.col("count") > F.col("n"), F.log((F.col("count") - F.col("n")) / (F.col("before_count") - F.col("own_before")))
    ).otherwise(F.log(BACKOFF * elsewhere))
    summed = (
        pairs.select("row", pair, "n", "own_before", "own_word", "own_all").join(model, "pair").groupBy("row")
        .agg(F.sum("n").alias("n_words"), F.sum(F.col("n") * log_score).alias("log_score"))
    )
    return rows.select("row", "doc_id").join(summed, "row", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), "log_score", (F.col("log_score") / F.col("n_words")).alias("mean_log_score")
    )
