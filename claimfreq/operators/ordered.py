"""Distributed running sums and exact order statistics.

Ranking metrics (Lorenz curves, Gini, gains, equal-exposure calibration bins,
AUC) and exact splits all need *inclusive running sums over a global sort*.
A window ordered over the whole table plans a single-partition exchange, and
partitioning it by model only gives one task per model. Instead:

1. Approximate cut points of the sort key are computed once per group and
   frozen as literals (they affect balance only, never results). When one score
   value holds many rows, its rows are split further by the tie-break column,
   so a hot value does not land in a single task.
2. Each row gets a bucket from those literals with a balanced comparison tree
   (a few codegen'd comparisons per row).
3. Per (group, bucket) totals are aggregated into a table of size
   groups x buckets, turned into exclusive offsets, and broadcast.
4. A window partitioned by (group, bucket) and ordered by (score, tie-break)
   adds the running sum to its offset.

The bucket of a row depends only on its own values, so a recomputed task after
a lost executor assigns the same buckets.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LONG_MAX = 9223372036854775807
# The broadcast offsets table has one row per (group, bucket); beyond this many
# rows it is left to the planner to choose the join.
_BROADCAST_ROWS = 2_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Buckets follow the shuffle partitions, up to this many: the bucket of a row is
# found by a comparison tree over the cut literals, whose size grows with it.
MAX_BUCKETS = 2048


def _default_buckets(df: DataFrame) -> int:
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 8
    return max(1, min(n, MAX_BUCKETS))


def _group_match(partition_by: list[str], values: tuple) -> Column:
    cond = F.lit(True)
    for name, value in zip(partition_by, values):
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def _search_tree(key: Column, cuts: list[Column], lo: int, hi: int) -> Column:
    """Number of cuts strictly below `key`, for cuts[lo:hi] sorted ascending."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key > cuts[mid], _search_tree(key, cuts, mid + 1, hi)).otherwise(
        _search_tree(key, cuts, lo, mid)
    )


@dataclass
class RunningTotals:
    """Rows with their inclusive running sums, and the per-group grand totals."""

    rows: DataFrame
    totals: DataFrame


def running_totals(
    df: DataFrame,
    score: str,
    tiebreak: str | None,
    sums: dict[str, Column],
    partition_by: list[str] | tuple[str, ...] = (),
    buckets: int | None = None,
    accuracy: int = 10000,
    keep_bucket: bool = False,
) -> RunningTotals:
    """Inclusive running sums of `sums` in ascending (score, tiebreak) order.

    `score` and `tiebreak` must be non-null; (score, tiebreak) should be unique
    within a group for a deterministic order (pass `tiebreak=None` when `score`
    alone is unique). Group columns must be non-null and few in number (models,
    strata, features). Returns the rows with one extra column per `sums` entry
    holding the running sum, and a small table of per-group totals. With
    `keep_bucket` the rows also carry their bucket number `_b`.
    """
    keys = list(partition_by)
    nb = buckets or _default_buckets(df)
    tb_name = "_tb"
    base = df.withColumn(tb_name, F.col(tiebreak) if tiebreak else F.lit(0).cast("long"))
    # without groups, one constant group keeps every window below keyed
    partition_by = keys or ["_g"]
    if not keys:
        base = base.withColumn("_g", F.lit(0))
    score_type = base.schema[score].dataType
    tb_type = base.schema[tb_name].dataType
    key = F.struct(F.col(score).alias("s"), F.col(tb_name).alias("t"))

    # 1. frozen cut points per group
    group_cuts: list[tuple[tuple, list[tuple]]] = []
    if nb > 1:
        probs = [i / nb for i in range(1, nb)]
        rows = base.groupBy(*partition_by).agg(
            F.percentile_approx(F.col(score), probs, accuracy).alias("_q")
        ).collect()
        heavy: list[tuple[tuple, object, int]] = []
        for r in rows:
            gvals = tuple(r[c] for c in partition_by)
            qs = [v for v in (r["_q"] or []) if v is not None]
            counts: dict = {}
            for v in qs:
                counts[v] = counts.get(v, 0) + 1
            cuts = [(v, _LONG_MAX) for v in sorted(counts)]
            group_cuts.append((gvals, cuts))
            for v, m in counts.items():
                if m > 1 and tiebreak:
                    heavy.append((gvals, v, m))
        if heavy:
            # split heavily tied score values by quantiles of the tie-break column
            mmax = max(m for _, _, m in heavy)
            sub_probs = [i / (mmax + 1) for i in range(1, mmax + 1)]
            cond = F.lit(False)
            for gvals, v, _ in heavy:
                cond = cond | (_group_match(partition_by, gvals) & (F.col(score) == F.lit(v).cast(score_type)))
            sub = (
                base.filter(cond)
                .groupBy(*partition_by, score)
                .agg(F.percentile_approx(F.col(tb_name), sub_probs, accuracy).alias("_q"))
                .collect()
            )
            extra: dict[tuple, list[tuple]] = {}
            for r in sub:
                gvals = tuple(r[c] for c in partition_by)
                for t in r["_q"] or []:
                    extra.setdefault(gvals, []).append((r[score], t))
            group_cuts = [(g, sorted(set(c + extra.get(g, [])))) for g, c in group_cuts]

    # 2. bucket per row from a balanced comparison tree over the literals
    bucket = F.lit(0)
    for gvals, cuts in reversed(group_cuts):
        if not cuts:
            continue
        lits = [
            F.struct(F.lit(s).cast(score_type).alias("s"), F.lit(t).cast(tb_type).alias("t")) for s, t in cuts
        ]
        tree = _search_tree(key, lits, 0, len(lits))
        bucket = tree if not keys else F.when(_group_match(partition_by, gvals), tree).otherwise(bucket)
    with_bucket = base.withColumn("_b", bucket.cast("int"))

    # 3. per-bucket totals -> exclusive offsets (small table)
    names = list(sums)
    per_bucket = with_bucket.groupBy(*partition_by, "_b").agg(*[F.sum(sums[n]).alias(n) for n in names])
    w_off = Window.partitionBy(*partition_by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *partition_by,
        "_b",
        *[F.sum(F.col(n)).over(w_off).alias(f"_off_{n}") for n in names],
    )
    totals = per_bucket.groupBy(*partition_by).agg(*[F.sum(F.col(n)).alias(n) for n in names])
    if not keys:
        totals = totals.drop("_g")
    n_groups = max(1, len(group_cuts))
    if n_groups * nb <= _BROADCAST_ROWS:
        offsets = F.broadcast(offsets)

    # 4. running sum inside each bucket plus the bucket's offset
    w_run = (
        Window.partitionBy(*partition_by, "_b")
        .orderBy(F.col(score), F.col(tb_name))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = with_bucket.select(
        "*", *[F.sum(sums[n]).over(w_run).alias(f"_run_{n}") for n in names]
    ).join(offsets, [*partition_by, "_b"], "left")
    out = running.select(
        *[c for c in df.columns],
        *(["_b"] if keep_bucket else []),
        *[
            (F.coalesce(F.col(f"_off_{n}"), F.lit(0).cast(running.schema[f"_run_{n}"].dataType)) + F.col(f"_run_{n}")).alias(n)
            for n in names
        ],
    )
    return RunningTotals(rows=out, totals=totals)


#: Order statistics are read off a table of at most so many (group, value, count) rows.
COLLECTED_COUNTS = 200_000
#: Into so many parts of about equally many values a larger table is cut.
PARTS = 1024


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """The places (from 1) of the values beside position p*(n-1), and how far it lies between."""
    place = p * (n - 1)
    return int(place) + 1, min(int(place) + 2, n), place - int(place)


def _merge_values(counts: DataFrame, partition_by: list[str], probs: list[float]) -> DataFrame:
    """`counts` with the same order statistics for `probs` in far fewer rows: the values of
    every group are cut into parts, and each part in which no wanted rank falls becomes one
    row, its greatest value with the number of all of them."""
    cuts = counts.groupBy(*partition_by).agg(F.percentile_approx("_v", [i / PARTS for i in range(1, PARTS)], 10 * PARTS).alias("cuts")).collect()
    part = F.lit(0)
    for row in cuts:
        own = [F.lit(v) for v in sorted(set(row["cuts"]))]
        part = F.when(_group_match(partition_by, tuple(row[c] for c in partition_by)), _search_tree(F.col("_v"), own, 0, len(own))).otherwise(part)
    parted = counts.withColumn("_part", part)
    sizes: dict[tuple, list[tuple[int, int]]] = {}
    for row in parted.groupBy(*partition_by, "_part").agg(F.sum("_c").alias("n")).collect():
        sizes.setdefault(tuple(row[c] for c in partition_by), []).append((row["_part"], row["n"]))
    wanted = F.lit(False)
    for group, parts in sizes.items():
        parts.sort()
        ends = list(accumulate(n for _, n in parts))
        ranks = {rank for p in probs for rank in _ranks(ends[-1], p)[:2]}
        hit = {parts[bisect_left(ends, rank)][0] for rank in ranks}
        wanted = wanted | (_group_match(partition_by, group) & F.col("_part").isin(*hit))
    return (
        parted.groupBy(*partition_by, "_part", F.when(wanted, F.col("_v")).alias("_kept"))
        .agg(F.max("_v").alias("_v"), F.sum("_c").alias("_c"))
        .select(*partition_by, "_v", "_c")
    )


def _quantiles_from_counts(table, partition_by, probs):
    """Order statistics from a collected Arrow table (group..., _v, _c)."""
    import numpy as np
    import pyarrow.compute as pc

    order = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in partition_by] + [("_v", "ascending")])
    table = table.take(order)
    vals = table.column("_v").to_numpy(zero_copy_only=False).astype(float)
    counts = table.column("_c").to_numpy(zero_copy_only=False).astype(np.int64)
    keys = list(zip(*[table.column(c).to_pylist() for c in partition_by])) if partition_by else [()] * len(vals)
    out = []
    start = 0
    while start < len(vals):
        stop = start
        while stop < len(vals) and keys[stop] == keys[start]:
            stop += 1
        v = vals[start:stop]
        cum = np.cumsum(counts[start:stop])
        n = int(cum[-1])
        for p in probs:
            lo, hi, between = _ranks(n, p)
            v_lo, v_hi = v[np.searchsorted(cum, lo)], v[np.searchsorted(cum, hi)]
            out.append((*keys[start], float(p), n, float(v_lo + between * (v_hi - v_lo))))
        start = stop
    return out


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    partition_by: list[str] | tuple[str, ...] = (),
    count: str | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles at position p*(n-1) of the sorted non-null
    values, per group. Each row stands for as many rows as its column `count` says, if
    given. Returns a small materialised table (partition_by..., p, n, q).

    Values are first counted per distinct value, combined before the shuffle. While
    there are too many to read off directly, those between the wanted ranks are merged;
    each time some hundredths of them remain. No task ever holds a whole group.
    """
    partition_by = list(partition_by)
    counts = (
        df.select(*partition_by, F.col(value).cast("double").alias("_v"), *([F.col(count).alias("_n")] if count else []))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*partition_by, "_v")
        .agg((F.sum("_n") if count else F.count(F.lit(1))).alias("_c"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    schema = T.StructType(
        [df.schema[c] for c in partition_by]
        + [T.StructField("p", T.DoubleType()), T.StructField("n", T.LongType()), T.StructField("q", T.DoubleType())]
    )
    cached, sizes = [counts], [counts.count()]
    try:
        while sizes[-1] > COLLECTED_COUNTS and (len(sizes) == 1 or sizes[-1] < sizes[-2]):
            cached.append(_merge_values(cached[-1], partition_by, probs).persist(StorageLevel.MEMORY_AND_DISK))
            sizes.append(cached[-1].count())
        return df.sparkSession.createDataFrame(_quantiles_from_counts(cached[-1].toArrow(), partition_by, probs), schema)
    finally:
        for table in cached:
            table.unpersist()
