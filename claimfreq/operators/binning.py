"""Bin edges and bin assignment: quantile edges, right-closed bins, equal-width
histograms.

Edges are learned by small aggregations and then frozen as literals, so
assigning a bin is a shuffle-free projection of codegen'd comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfreq.operators.ordered import exact_quantiles


def even_probs(q: int) -> list[float]:
    """0, 1/q, ..., 1."""
    return [i / q for i in range(q + 1)]


def long_values(df: DataFrame, columns: list[str], id_cols: list[str] | None = None) -> DataFrame:
    """Unpivot numeric `columns` to (feature, value) rows (NaN becomes NULL)."""
    ids = id_cols or []
    stacked = df.select(
        *ids,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_fv"),
    )
    return stacked.select(*ids, "_fv.feature", F.when(~F.isnan("_fv.value"), F.col("_fv.value")).alias("value"))


def quantile_edges(
    df: DataFrame,
    columns: list[str],
    q: int = 10,
    fallback: str = "midpoint",
    count: str | None = None,
) -> dict[str, list[float]]:
    """Distinct linearly interpolated quantiles at 0, 1/q, ..., 1 per column,
    ignoring missing values. With fewer than three distinct edges the edges are
    the distinct values of (min, midpoint, max). Returns {column: edges}; a
    column with no value maps to an empty list. Each row stands for as many rows as
    its column `count` says, if given. Only the (columns x q) quantile values reach
    the Spark driver.
    """
    probs = even_probs(q)
    qs = exact_quantiles(long_values(df, columns, [count] if count else None), "value", probs, ["feature"], count).collect()
    by_feature: dict[str, dict[float, float]] = {}
    for r in qs:
        by_feature.setdefault(r["feature"], {})[r["p"]] = r["q"]
    out = {}
    for c in columns:
        vals = by_feature.get(c)
        if not vals:
            out[c] = []
            continue
        edges = sorted(set(vals[p] for p in sorted(vals)))
        if len(edges) < 3 and fallback == "midpoint":
            lo, hi = vals[min(vals)], vals[max(vals)]
            edges = sorted(set([lo, (lo + hi) / 2.0, hi]))
        out[c] = edges
    return out


def right_closed_bin(value: str | Column, edges: list[float], clamp: bool = False) -> Column:
    """0-based bin of right-closed intervals (e_i, e_(i+1)]; bin 0 also holds e_0.

    A missing value, or one outside [e_0, e_k], gets NULL (with `clamp=True`,
    values outside are put in the first or last bin instead).
    """
    v = F.col(value) if isinstance(value, str) else value
    if len(edges) < 2:
        if len(edges) == 1:
            return F.when(v == F.lit(edges[0]), F.lit(0))
        return F.lit(None).cast("int")
    k = len(edges) - 1
    expr = F.lit(None).cast("int")
    # walk from the top so that the first matching upper edge wins
    for i in range(k - 1, -1, -1):
        expr = F.when(v <= F.lit(float(edges[i + 1])), F.lit(i)).otherwise(expr)
    inside = (v >= F.lit(float(edges[0]))) & (v <= F.lit(float(edges[-1])))
    if clamp:
        return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("int")).when(v < F.lit(float(edges[0])), 0).when(
            v > F.lit(float(edges[-1])), k - 1
        ).otherwise(expr)
    return F.when(inside, expr)


def bin_bounds(bin_col: str | Column, edges: list[float]) -> tuple[Column, Column]:
    """(lo, hi) edge columns of a bin index column; NULL for a NULL bin."""
    b = F.col(bin_col) if isinstance(bin_col, str) else bin_col
    if len(edges) < 2:
        e = float(edges[0]) if edges else None
        return F.when(b.isNotNull(), F.lit(e)), F.when(b.isNotNull(), F.lit(e))
    arr = F.array(*[F.lit(float(e)) for e in edges])
    # guard explicitly: element_at over a literal array does not return NULL for a NULL index
    return F.when(b.isNotNull(), F.try_element_at(arr, b + 1)), F.when(b.isNotNull(), F.try_element_at(arr, b + 2))


def equal_width_edges(lo: float, hi: float, k: int) -> list[float]:
    """k equal-width bins over [lo, hi]: lo + i*(hi-lo)/k for i = 0..k."""
    step = (hi - lo) / k
    return [lo + i * step for i in range(k)] + [hi]


def equal_width_index(v: Column, lo: Column, hi: Column, k: int) -> Column:
    """0-based bin of left-closed equal-width bins over [lo, hi], the last bin
    also closed on the right. Edges are lo + i*step with step = (hi-lo)/k, and a
    value exactly on an edge goes to the bin that edge opens."""
    step = (hi - lo) / F.lit(float(k))
    raw = F.floor((v - lo) * F.lit(float(k)) / (hi - lo)).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(k - 1))
    edge_lo = lo + idx.cast("double") * step
    edge_hi = F.when(idx + 1 == F.lit(k), hi).otherwise(lo + (idx + 1).cast("double") * step)
    return (
        F.when(v < edge_lo, idx - 1)
        .when((v >= edge_hi) & (idx != F.lit(k - 1)), idx + 1)
        .otherwise(idx)
    )


def equal_width_histogram(
    df: DataFrame,
    value: str,
    bins: int = 20,
    weight: str | None = None,
    partition_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Equal-width histogram over [min, max] of `value` per group, empty bins
    included. A constant column spans [v - 0.5, v + 0.5]. Rows missing the value
    (or the weight) are dropped together.

    Returns (partition_by..., bin, lo, hi, count, weight_sum, total_count,
    total_weight). Two aggregations: min/max per group (a tiny table joined by
    broadcast), then counts per (group, bin) with map-side combine.
    """
    keys = list(partition_by)
    partition_by = keys or ["_g"]
    if not keys:
        df = df.withColumn("_g", F.lit(0))
    cols = [*partition_by, F.col(value).cast("double").alias("_v")]
    cols.append((F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"))
    rows = df.select(*cols).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    rows = rows.filter(F.col("_w").isNotNull() & ~F.isnan("_w"))
    stats = rows.groupBy(*partition_by).agg(
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
        F.count(F.lit(1)).alias("total_count"),
        F.sum("_w").alias("total_weight"),
    )
    stats = stats.select(
        *partition_by,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
        "total_count",
        "total_weight",
    )
    # one stats row per group: a bounded broadcast
    joined = rows.join(F.broadcast(stats), partition_by, "inner")
    counted = joined.groupBy(*partition_by, equal_width_index(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("_w").alias("weight_sum")
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return grid.join(counted, [*partition_by, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin").cast("double") * step).alias("lo"),
        F.when(F.col("bin") == F.lit(bins - 1), F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1).cast("double") * step)
        .alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("weight_sum"), F.lit(0.0)).alias("weight_sum"),
        "total_count",
        "total_weight",
    )
