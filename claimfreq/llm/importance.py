"""Choose documents that resemble a target set, by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are counted: one of
the target documents, one of all. A document's log weight is the sum over its
n-grams of the log ratio of the two. Adding Gumbel noise and taking the k largest
draws k documents without replacement in proportion to their weights.

Defined results for odd rows: a null or wordless text has the log weight 0; rows
that repeat an id and a text draw the same noise and are told apart by nothing,
so a tie at the border may keep either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimfreq.llm.wordhash import NOT_SPACE, shingle_hashes, word_hashes
from claimfreq.llm.workspace import Workspace

BUCKET_BITS = 16


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Bucket numbers of each text's words and word pairs."""
    words, begins = word_hashes(texts, NOT_SPACE)
    pairs, pair_begins = shingle_hashes(words, begins, 2)
    shift = np.uint64(64 - BUCKET_BITS)
    for a, b, c, d in zip(begins[:-1], begins[1:], pair_begins[:-1], pair_begins[1:], strict=True):
        yield np.concatenate((words[a:b] >> shift, pairs[c:d] >> shift if b - a > 1 else pairs[:0])).astype(np.int64)


def log_ratios(docs: DataFrame, target: DataFrame, most: int = 20_000) -> np.ndarray:
    """For each bucket, the log of its share in the target over its share in all
    documents. `target` names the target documents by doc_id; at most `most` of
    them, chosen by hash, are counted, and all of `docs`."""
    chosen = target.select(F.col("doc_id").alias("wanted")).where("wanted is not null").distinct().orderBy(F.xxhash64("wanted"), "wanted").limit(most)
    flagged = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("wanted"), "left").select(
        F.col("text").cast("string").alias("text"), F.col("wanted").isNotNull().alias("target")
    )

    def count(batches) -> Iterator[pa.RecordBatch]:
        size = 1 << BUCKET_BITS
        every, wanted = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                for grams, flag in zip(_grams(batch["text"]), batch["target"].to_pylist(), strict=True):
                    np.add.at(every, grams, 1)
                    if flag:
                        np.add.at(wanted, grams, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(every), pa.array(wanted)], ["bucket", "n", "target"])

    sums = flagged.mapInArrow(count, "bucket long, n long, target long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("target").alias("target"))
    table = sums.toArrow().sort_by("bucket")
    if not len(table):
        return np.zeros(1 << BUCKET_BITS)
    every, wanted = table["n"].to_numpy() + 1.0, table["target"].to_numpy() + 1.0
    return np.log(wanted / wanted.sum()) - np.log(every / every.sum())


def resample(docs: DataFrame, target: DataFrame, fraction: float, seed: int = 1) -> DataFrame:
    """doc_id, log_weight and draw (log weight with noise) of the chosen `fraction`
    of `docs`, largest draws first in rank."""
    ws = Workspace(docs.sparkSession, "resampling")
    ratios = log_ratios(docs, target)

    def weigh(batches) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                weights = [float(ratios[grams].sum()) for grams in _grams(batch["text"])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["noise"], pa.array(weights, pa.float64())], ["doc_id", "noise", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = rows.withColumn("noise", -F.log(-F.log(uniform))).mapInArrow(weigh, "doc_id long, noise double, log_weight double")
    drawn = ws.save(weighed.select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("draw")))
    return largest(drawn, "draw", round(fraction * drawn.count()))


def largest(rows: DataFrame, by: str, k: int) -> DataFrame:
    """Exactly the `k` rows with the largest `by`, without sorting them all: a sketch
    brackets the border, and only the rows inside the bracket are ranked."""
    total = rows.count()
    if k >= total:
        return rows
    share, near = 1 - k / total, 5e-5
    low, high = rows.agg(F.percentile_approx(by, [max(0.0, share - near), min(1.0, share + near)], 100_000)).first()[0]
    above = rows.where(F.col(by) > high)
    order = Window.orderBy(F.desc(by), *[c for c in rows.columns if c != by])
    border = rows.where(F.col(by).between(low, high)).withColumn("place", F.row_number().over(order))
    return above.unionAll(border.where(F.col("place") <= k - above.count()).drop("place"))
