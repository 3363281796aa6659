"""Pack tokenised documents into sequences of a fixed length.

Lengths repeat, so the packing is planned on the counts of each length (at most
`size` numbers) and not on documents. The plan takes the longest piece left and
looks for one, two or three lengths that sum exactly to its gap; where there are
none it puts in the longest piece that fits and looks again. A combination is
used as often as its counts allow. Pieces then take their places by their rank
among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimfreq.llm.tokens import Encoder, slices
from claimfreq.llm.workspace import Workspace

#: About so many pieces are ranked together in one sort.
RANKED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end: int = 2) -> DataFrame:
    """doc_id, piece, start and ids (little-endian unsigned 32-bit integers) of every
    document's tokens with `end` after them. A document of more than `size` tokens
    is cut into pieces of that length, of which the first may be shorter. A null
    or empty text is one piece with the end id alone."""

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, pieces, starts, ids = [], [], [], []
                for i, found in enumerate(Encoder.shared(tokenizer).encode_all(part["text"], end)):
                    first = (len(found) // 4 - 1) % size + 1
                    begins = [0, *range(first, len(found) // 4, size)]
                    rows += [i] * len(begins)
                    pieces += range(len(begins))
                    starts += begins
                    ids += [found[4 * a : 4 * b] for a, b in zip(begins, [*begins[1:], len(found) // 4], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, ids binary")


def places(docs: DataFrame, tokenizer: str, size: int = 1024, end: int = 2) -> DataFrame:
    """Where every piece of `token_pieces` lies, with its length and the CRC-32 of its
    ids in place of the ids. Joined to the pieces, `sequences` gives the sequences."""
    pieces = token_pieces(docs, tokenizer, size, end).select(
        "doc_id",
        "piece",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return pack(pieces, size)


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """`pieces` (with a column length from 1 to `size`) and for each the sequence_id
    and the offset where it lies. Sequences have no gaps between pieces. Equal rows
    get different places; an empty table gives an empty one."""
    ws = Workspace(pieces.sparkSession, "packing")
    columns = pieces.columns
    pieces = ws.save(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = plan(counts, size)

    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (int(k), n // RANKED_TOGETHER + 1)]) if counts else F.create_map(F.lit(0), F.lit(1))
    row = F.xxhash64(*columns)
    dealt = pieces.withColumn("share", F.pmod(row, shares[F.col("length").cast("int")]))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares_before = (
        dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
        .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "share").orderBy(row, *columns)
    ranked = (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(shares_before, ["length", "share"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .select(*columns, "rank")
    )
    keys = runs["length"] << 44 | runs["rank"]

    def place(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy().astype(np.int64) << 44 | rank, "right") - 1
            sequence = runs["sequence"][at] + rank - runs["rank"][at]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence), pa.array(runs["offset"][at])],
                [*columns, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and the ids of its pieces in order."""
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.expr("aggregate(parts, X'', (all, x) -> concat(all, x.ids))").alias("ids"))
    )


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Runs of equal places: pieces of `length` from `rank` on lie at `offset` in the
    sequences from `sequence` on, one after the other. Sorted by length and rank."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, runs, sequence = np.zeros(size + 1, np.int64), [], 0
    for longest in range(size, 0, -1):
        while left[longest]:
            chosen = [longest]
            left[longest] -= 1
            gap = size - longest
            while gap:
                more = exact_fill(left, gap)
                if not more:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    more = [int(fitting[-1])]
                for length in more:
                    left[length] -= 1
                    gap -= length
                chosen += more
            lengths, times = np.unique(chosen, return_counts=True)
            left[lengths] += times
            repeats = int((left[lengths] // times).min())
            offset = 0
            for length in chosen:
                runs.append((length, used[length], sequence, offset))
                used[length] += repeats
                left[length] -= repeats
                offset += length
            sequence += repeats
    kinds = [("length", np.int64), ("rank", np.int64), ("sequence", np.int64), ("offset", np.int64)]
    return np.sort(np.array(runs, kinds), order=["length", "rank"])


def exact_fill(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths still available that sum to `gap`, or none; the
    fewest and then the longest first."""
    if left[gap]:
        return [gap]
    if pair := _pair(left, gap):
        return pair
    for first in np.flatnonzero(left[:gap])[::-1]:
        left[first] -= 1
        pair = _pair(left, gap - int(first))
        left[first] += 1
        if pair:
            return [int(first), *pair]
    return []


def _pair(left: np.ndarray, total: int) -> list[int]:
    lower = np.arange(1, total // 2 + 1)
    ok = (left[lower] > 0) & (left[total - lower] > (lower * 2 == total))
    return [total - int(lower[ok.argmax()]), int(lower[ok.argmax()])] if ok.any() else []
