"""Near-duplicate documents by HyperMinHash.

A document is its set of distinct word runs (shingles). The 64-bit shingle
hashes fall into 252 buckets; a bucket keeps of its smallest hash the number of
leading zeros and ten mantissa bits, two bytes in all. Bands of such registers
propose candidates, a Jaccard estimate corrected for registers that agree by
chance drops most wrong ones, and the full sets decide.

Documents with equal sets are one class from the start, so copies cost one row
each however many there are, and only classes are compared.

Defined results for odd rows: a null, empty or all-space text has an empty set
and links with nothing; rows with equal text are linked even if their id repeats
or is null; a null id is never the smallest of a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimfreq.llm.components import link_buckets
from claimfreq.llm.wordhash import mix, shingle_hashes, word_hashes
from claimfreq.llm.workspace import Workspace

REGISTERS = 252
BAND = 6  # at a similarity of 0.8, one pair in 300,000 shares none of the 42 bands
MANTISSA_BITS = 10
#: Sets with fewer shingles are too small for an estimate.
SMALL = 32
VALUE_BITS = 56  # of a 64-bit hash, the upper eight choose the register
_SEEDS = np.random.default_rng(11)
#: For each register, the order in which it looks for a filled one if it is empty.
_PROBES = np.array([_SEEDS.permutation(REGISTERS) for _ in range(REGISTERS)])
_BAND_SEEDS = mix(np.arange(1, REGISTERS // BAND + 1, dtype=np.uint64))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, slack: float = 0.2) -> DataFrame:
    """One row per row of `docs` (columns doc_id and text are used): doc_id,
    n_shingles, component_id (smallest doc_id reachable through links), kept,
    text_hash and group (a name of the component; null without words).

    Two documents are linked when 100 * shared >= percent * all of their
    distinct shingles. `slack` is how far below that the estimate may lie before
    a candidate is dropped: 0.2 is almost eight standard errors. Sets of fewer than
    SMALL shingles are compared without an estimate, as one shingle weighs much there.
    """
    ws = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    rows = ws.save(
        texts.mapInArrow(
            lambda batches: _signatures(batches, shingle),
            "doc_id long, n_shingles long, node long, registers binary, text_hash long",
        )
    )
    classes = ws.save(
        rows.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.max("registers").alias("registers"), F.count("*").alias("copies"))
    )
    members = classes.select("node", "registers", "copies").mapInArrow(_bands, "bucket long, node long, copies long")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = ws.save(members.join(shared, "bucket"))
    wanted = members.select("node").distinct().join(classes.select("node", "doc_id"), "node")
    candidates = ws.save(
        texts.mapInArrow(lambda batches: _with_node(batches, shingle), "own long, own_id long, text string")
        .join(wanted, F.expr("own = node and own_id <=> doc_id"))
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def confirm(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(classes.selectExpr(f"node as {side}", f"n as {side}_n", f"registers as {side}_registers"), side)
        sizes = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
        likely = pairs.where(sizes).mapInArrow(lambda x: _likely(x, percent / 100 - slack), "a long, b long")
        for side in ("a", "b"):
            likely = likely.join(candidates.selectExpr(f"node as {side}", f"text as {side}_text"), side)
        return likely.mapInArrow(lambda x: _linked(x, shingle, percent), "a long, b long")

    linked = link_buckets(ws, members, confirm)
    labelled = classes.select("node", "doc_id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        rows.select("doc_id", "n_shingles", "text_hash", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(labelled.select("node", "component").join(smallest, "component").select("node", "component", "component_id"), "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(False)))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_hash", F.col("component").alias("group"))
    )


def distinct_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of near duplicates, that with the smallest
    doc_id. Rows without words all stay."""
    found = near_duplicates(docs, shingle, percent)
    first = found.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("x")).select("x.*")
    stays = first.unionAll(found.where("group is null").select("doc_id", "text_hash").distinct())
    stays = stays.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    copy = F.row_number().over(Window.partitionBy("own_id", "own_hash").orderBy("own_id"))
    joined = rows.join(stays, F.expr("own_id <=> id and own_hash = hash")).withColumn("copy", copy)
    return joined.where(F.col("copy").eqNullSafe(1) | ~F.coalesce(F.col("doc.text"), F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")).select("doc.*")


def _sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, begins = shingle_hashes(*word_hashes(texts), shingle)
    return (np.unique(hashes[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True))


def _node(values: np.ndarray) -> int:
    """One 64-bit name for a set."""
    total = mix(values + np.uint64(len(values))).sum(dtype=np.uint64)
    return int(mix(np.array([total ^ np.uint64(len(values))]))[0].astype(np.int64))


def _parts(batches, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough for long texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _signatures(batches, shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        sizes, nodes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        least = np.full((len(batch), REGISTERS), np.iinfo(np.uint64).max, np.uint64)
        firsts = np.arange(REGISTERS + 1, dtype=np.uint64) << np.uint64(VALUE_BITS)
        for i, values in enumerate(_sets(batch["text"], shingle)):
            if not len(values):
                continue
            sizes[i], nodes[i] = len(values), _node(values)
            at = np.searchsorted(values, firsts)
            filled = np.diff(at) > 0
            if not filled.any():
                filled[0], at[0] = True, 0
            least[i, filled] = values[at[:-1][filled]] & np.uint64((1 << VALUE_BITS) - 1)
            if not filled.all():
                empty = np.flatnonzero(~filled)
                probes = _PROBES[empty]
                least[i, empty] = least[i, probes[np.arange(len(empty)), filled[probes].argmax(1)]]
        packed = _compress(least)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), pa.array(nodes), pa.array([r.tobytes() for r in packed], pa.binary()), batch["text_hash"]],
            ["doc_id", "n_shingles", "node", "registers", "text_hash"],
        )


def _compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of each value, as one 16-bit register."""
    value = np.maximum(least & np.uint64((1 << VALUE_BITS) - 1), np.uint64(1 << MANTISSA_BITS))
    bits = np.frexp((value >> np.uint64(4)).astype(np.float64))[1].astype(np.uint64) + np.uint64(4)
    mantissa = (value >> (bits - np.uint64(MANTISSA_BITS + 1))) & np.uint64((1 << MANTISSA_BITS) - 1)
    return ((np.uint64(VALUE_BITS) - bits) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _bands(batches) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches, 4096):
        bands = _registers(batch["registers"]).reshape(len(batch), -1, BAND).astype(np.uint64)
        keys = np.broadcast_to(_BAND_SEEDS, bands.shape[:2])
        for j in range(BAND):
            keys = mix(keys ^ bands[:, :, j])
        nodes, copies = (pa.array(np.repeat(batch[c].to_numpy(), keys.shape[1])) for c in ("node", "copies"))
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), nodes, copies], ["bucket", "node", "copies"])


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Expected share of registers that agree although two sets of n and m
    elements have none in common: over all leading-zero counts, the chance that
    both smallest values lie in the same mantissa cell."""
    n, m = n / 256, m / 256
    low = 0.5 ** np.arange(1, VALUE_BITS - MANTISSA_BITS)
    rate = (n + m)[:, None]
    mass = np.exp(-rate * low) - np.exp(-rate * 2 * low)
    return (n * m / (n + m) * (mass * low).sum(1)) / (1 << MANTISSA_BITS)


def _likely(batches, least: float) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches, 4096):
        same = (_registers(batch["a_registers"]) == _registers(batch["b_registers"])).mean(1)
        n, m = (batch[c].to_numpy().astype(float) for c in ("a_n", "b_n"))
        chance = chance_agreement(n, m)
        keep = pa.array(((same - chance) / (1 - chance) >= least) | (np.minimum(n, m) < SMALL))
        yield batch.select(["a", "b"]).filter(keep)


def _with_node(batches, shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        nodes = pa.array([_node(v) if len(v) else None for v in _sets(batch["text"], shingle)], pa.int64())
        yield pa.RecordBatch.from_arrays([nodes, batch["doc_id"], batch["text"]], ["own", "own_id", "text"])


def _linked(batches, shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches, 256):
        keep = []
        for a, b in zip(_sets(batch["a_text"], shingle), _sets(batch["b_text"], shingle), strict=True):
            shared = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
            keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
