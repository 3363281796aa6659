"""Profiling and risk exploration of a table.

Each profile is one or two aggregations that scan the table once and return a
small result; per-column statistics are computed for all columns in the same
`agg` and turned into rows with `inline`, never by a loop of jobs per column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimfreq.functions.columns import claim_indicator
from claimfreq.operators.binning import (
    equal_width_edges,
    equal_width_histogram,
    even_probs,
    long_values,
    right_closed_bin,
)
from claimfreq.operators.ordered import exact_quantiles

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def _missing(c: str, dt: T.DataType) -> Column:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def _present(c: str, dt: T.DataType) -> Column:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), F.col(c))
    return F.col(c)


def table_overview(df: DataFrame, roles: dict[str, str] | None = None) -> DataFrame:
    """One row per column: position, name, Spark type name, modelling role, and
    the table's row and column counts."""
    roles = roles or {}
    fields = df.schema.fields

    def role(f: T.StructField) -> str:
        if f.name in roles:
            return roles[f.name]
        return "numeric" if is_numeric(f.dataType) else "categorical"

    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(role(f)).alias("role"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(entries), "row_count", F.lit(len(fields)).alias("column_count"))


def missing_rates(df: DataFrame, top: int = 20) -> DataFrame:
    """Share of missing values (NULL, or NaN for doubles) per column, highest
    first (ties by name), at most `top` rows."""
    fields = df.schema.fields
    agg = df.agg(*[F.avg(_missing(f.name, f.dataType).cast("double")).alias(f"_m{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing_rate")) for i, f in enumerate(fields)]
    )
    rows = agg.select(F.inline(entries))
    ranked = rows.orderBy(F.col("missing_rate").desc(), F.col("column_name")).limit(top)
    # the ranked table has at most `top` rows; numbering it needs no distributed sort
    from pyspark.sql import Window

    w = Window.orderBy(F.col("missing_rate").desc(), F.col("column_name"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "missing_rate")


# Column roles recognised from lower-cased column names. The first pattern of a
# role that matches wins; a column may fill several roles.
ROLE_PATTERNS = {
    "exposure": [r"expo"],
    "claim_cnt": [r"claim.?(nb|num|cnt|count)", r"n.?claims", r"nb.?claim"],
    "claim_amt": [r"claim.?(amt|amount|cost)", r"paid", r"sever"],
    "premium": [r"prem"],
    "age_drv": [r"driv.?age", r"age.?driv", r"drv.?age"],
    "veh_age": [r"veh.?age", r"car.?age"],
    "veh_power": [r"veh.?pow", r"power"],
    "region": [r"region"],
}


def guess_columns(columns: list[str]) -> dict[str, str]:
    """Role -> column name, by the patterns of `ROLE_PATTERNS` (pattern order
    wins over column order)."""
    found = {}
    lowered = [(c, c.lower()) for c in columns]
    for role, patterns in ROLE_PATTERNS.items():
        for pat in patterns:
            hit = next((c for c, lc in lowered if re.search(pat, lc)), None)
            if hit is not None:
                found[role] = hit
                break
    return found


def role_stats(df: DataFrame) -> DataFrame:
    """Headline statistics for columns recognised by name: exposure sum, claim
    count sum, claims per row (at least one row), mean claim amount over paid
    rows and mean premium, each only when its column exists."""
    roles = guess_columns(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    stats: list[tuple[str, str, Column]] = []
    n = F.count(F.lit(1))
    if "exposure" in roles:
        c = roles["exposure"]
        stats.append(("exposure_sum", c, F.sum(_present(c, types[c])).cast("double")))
    if "claim_cnt" in roles:
        c = roles["claim_cnt"]
        s = F.sum(_present(c, types[c])).cast("double")
        stats.append(("claims_sum", c, s))
        stats.append(("claims_rate", c, s / F.greatest(n, F.lit(1)).cast("double")))
    if "claim_amt" in roles:
        c = roles["claim_amt"]
        v = _present(c, types[c])
        stats.append(("severity_mean_on_paid", c, F.avg(F.when(v > 0, v)).cast("double")))
    if "premium" in roles:
        c = roles["premium"]
        stats.append(("premium_mean", c, F.avg(_present(c, types[c])).cast("double")))
    if not stats:
        return df.sparkSession.createDataFrame([], "stat string, column_name string, value double")
    agg = df.agg(*[expr.alias(f"_s{i}") for i, (_, _, expr) in enumerate(stats)])
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("stat"), F.lit(col).alias("column_name"), F.col(f"_s{i}").alias("value"))
            for i, (name, col, _) in enumerate(stats)
        ]
    )
    return agg.select(F.inline(entries))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def describe_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column over its
    non-missing values (NaN missing; infinities count)."""
    cols = columns or numeric_columns(df)
    long = long_values(df, cols)
    basic = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["feature"])
    wide = qs.groupBy("feature").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.toDF("feature", "p25", "p50", "p75")
    order = cols
    frame = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(order)], "feature string, _o int")
    out = frame.join(basic, "feature", "left").join(wide, "feature", "left").orderBy("_o")
    return out.select(
        F.col("feature").alias("column_name"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


PROFILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]


def numeric_profile(df: DataFrame, column: str) -> DataFrame:
    """min, max, mean and the 5/25/50/75/95th interpolated percentiles."""
    long = long_values(df, [column])
    basic = long.groupBy("feature").agg(F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
    qs = exact_quantiles(long, "value", PROFILE_PROBS, ["feature"])
    wide = qs.groupBy("feature").pivot("p", PROFILE_PROBS).agg(F.first("q")).toDF("feature", "p05", "p25", "p50", "p75", "p95")
    return _profile_row(df, column, basic, wide)


def approx_numeric_profile(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """As `numeric_profile`, but the percentiles are approximate (a rank error of
    at most n/accuracy) from one mergeable sketch, for very large columns."""
    long = long_values(df, [column]).filter(F.col("value").isNotNull())
    agg = long.groupBy("feature").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", PROFILE_PROBS, accuracy).alias("_q"),
    )
    basic = agg.select("feature", "min", "max", "mean")
    wide = agg.select("feature", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p25", "p50", "p75", "p95"])])
    return _profile_row(df, column, basic, wide)


def _profile_row(df: DataFrame, column: str, basic: DataFrame, wide: DataFrame) -> DataFrame:
    frame = df.sparkSession.createDataFrame([(column,)], "feature string")
    out = frame.join(basic, "feature", "left").join(wide, "feature", "left")
    return out.select(
        F.col("feature").alias("column_name"),
        "min",
        "max",
        "mean",
        F.col("p50").alias("median"),
        "p05",
        "p25",
        "p50",
        "p75",
        "p95",
    )


def categorical_profile(df: DataFrame, column: str, top: int = 5) -> DataFrame:
    """Distinct count (NULL counted as a value) and the `top` most frequent
    non-null values (ties by value)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    n_distinct = counts.agg(F.count(F.lit(1)).alias("n_distinct"))
    from pyspark.sql import Window

    top_rows = counts.filter(F.col(column).isNotNull()).orderBy(F.col("n").desc(), F.col(column)).limit(top)
    w = Window.orderBy(F.col("n").desc(), F.col(column))
    ranked = top_rows.select(F.row_number().over(w).cast("int").alias("rank"), F.col(column).cast("string").alias("value"), F.col("n").cast("long"))
    # a one-row table of the distinct count, attached on a constant key
    one = F.lit(1).alias("_k")
    return ranked.select("*", one).join(F.broadcast(n_distinct.select("*", one)), "_k").select(
        "rank", "value", "n", F.col("n_distinct").cast("long")
    )


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram with the share of rows per bin."""
    h = equal_width_histogram(df, column, bins)
    return h.select(
        "bin",
        "lo",
        "hi",
        ((F.col("lo") + F.col("hi")) / 2).alias("bin_center"),
        F.col("count").alias("n"),
        (F.col("count").cast("double") / F.col("total_count").cast("double")).alias("share"),
    ).orderBy("bin")


def weighted_histogram(df: DataFrame, column: str, weight: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram with the share of `weight` per bin; incomplete
    (value, weight) pairs are dropped together."""
    h = equal_width_histogram(df, column, bins, weight=weight)
    return h.select(
        "bin",
        "lo",
        "hi",
        ((F.col("lo") + F.col("hi")) / 2).alias("bin_center"),
        "weight_sum",
        F.when(F.col("total_weight") != 0, F.col("weight_sum") / F.col("total_weight")).alias("share"),
    ).orderBy("bin")


def category_exposure(df: DataFrame, column: str, exposure: str | None = None) -> DataFrame:
    """Rows and, when given, total non-missing exposure per non-null level."""
    aggs = [F.count(F.lit(1)).cast("long").alias("n")]
    if exposure is not None:
        dt = df.schema[exposure].dataType
        aggs.append(F.coalesce(F.sum(_present(exposure, dt)), F.lit(0.0)).cast("double").alias("exposure_sum"))
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(*aggs)


def feature_summary(df: DataFrame, numeric: list[str], categorical: list[str], top: int = 3) -> DataFrame:
    """Per feature: missing share; numeric min/p25/mean/p75/max and distinct
    count; categorical distinct count (NULL excluded) and the `top` most
    frequent values with NULL counted as a value (ties by value, NULL last).

    The input is cached for the three small aggregations (overall statistics,
    exact quartiles, level counts); the nine-row result is returned
    materialised.
    """
    from pyspark import StorageLevel
    from pyspark.sql import Window

    spark = df.sparkSession
    src = df.select(*numeric, *categorical).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        types = {f.name: f.dataType for f in src.schema.fields}
        aggs = []
        for c in numeric + categorical:
            aggs.append(F.avg(_missing(c, types[c]).cast("double")).alias(f"{c}__miss"))
            aggs.append(F.count_distinct(_present(c, types[c])).alias(f"{c}__nu"))
        for c in numeric:
            v = _present(c, types[c])
            aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.avg(v).alias(f"{c}__mean")]
        head = src.agg(*aggs).first()
        quart: dict[tuple[str, float], float] = {}
        if numeric:
            for r in exact_quantiles(long_values(src, numeric), "value", [0.25, 0.75], ["feature"]).collect():
                quart[(r["feature"], r["p"])] = r["q"]
        tops: dict[str, list] = {}
        if categorical:
            long = src.select(
                F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical])).alias("_fv")
            ).select("_fv.*")
            counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
            # levels per feature are its distinct values: a small table after aggregation
            w = Window.partitionBy("feature").orderBy(F.col("_c").desc(), F.col("value").asc_nulls_last())
            for r in counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).collect():
                tops.setdefault(r["feature"], []).append((r["_r"], r["value"]))
        rows = []
        for c in numeric:
            rows.append(
                (c, "numeric", head[f"{c}__miss"], _fl(head[f"{c}__min"]), quart.get((c, 0.25)), _fl(head[f"{c}__mean"]),
                 quart.get((c, 0.75)), _fl(head[f"{c}__max"]), int(head[f"{c}__nu"]), None)
            )
        for c in categorical:
            vals = [v for _, v in sorted(tops.get(c, []), key=lambda x: x[0])]
            rows.append((c, "categorical", head[f"{c}__miss"], None, None, None, None, None, int(head[f"{c}__nu"]), vals))
    finally:
        src.unpersist()
    return spark.createDataFrame(
        rows,
        "feature string, kind string, missing_rate double, min double, p25 double, mean double, p75 double, "
        "max double, n_unique bigint, top_values array<string>",
    )


def _fl(v):
    return None if v is None else float(v)


def target_by_level(df: DataFrame, column: str, target: Column, exposure: str | None = None) -> DataFrame:
    """Per non-null level: rows, exposure and sum(y*e)/sum(e), or mean(y) when
    there is no exposure or the level's exposure is <= 0."""
    rows = df.filter(F.col(column).isNotNull()).withColumn("_y", target)
    return rows.groupBy(column).agg(*_target_measures(exposure))


def _target_measures(exposure: str | None) -> list[Column]:
    out = [F.count(F.lit(1)).cast("long").alias("n")]
    if exposure is None:
        out += [F.lit(None).cast("double").alias("exposure_sum"), F.avg("_y").cast("double").alias("avg_target")]
        return out
    e = F.sum(exposure)
    out += [
        e.cast("double").alias("exposure_sum"),
        F.when(e > 0, F.sum(F.col("_y") * F.col(exposure)) / e).otherwise(F.avg("_y")).cast("double").alias("avg_target"),
    ]
    return out


def target_by_bin(df: DataFrame, column: str, target: Column, exposure: str | None = None, bins: int = 5) -> DataFrame:
    """`target_by_level` over right-closed quantile bins of a numeric column
    (edges learned on its non-null values); equal-width bins when fewer than
    two distinct edges remain."""
    vals = df.filter(F.col(column).isNotNull() & ~F.isnan(F.col(column).cast("double")))
    qs = exact_quantiles(vals, column, even_probs(bins)).collect()
    edges = sorted(set(r["q"] for r in qs))
    if len(edges) < 2 and edges:
        edges = [edges[0]]
    b = right_closed_bin(F.col(column).cast("double"), edges)
    binned = vals.withColumn("bin", b).filter(F.col("bin").isNotNull()).withColumn("_y", target)
    from claimfreq.operators.binning import bin_bounds

    lo, hi = bin_bounds("bin", edges)
    out = binned.groupBy("bin").agg(*_target_measures(exposure))
    return out.select(F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"), "n", "exposure_sum", "avg_target").orderBy("bin")


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-null; r is NULL for fewer than two
    rows or a constant variable (no division error under ANSI mode)."""
    n = F.regr_count(y, x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    r = F.when((n >= 2) & (F.regr_sxx(y, x) > 0) & (F.regr_syy(y, x) > 0), r)
    return n, r


def target_correlation(df: DataFrame, column: str, target: Column, target_name: str) -> DataFrame:
    """Unweighted Pearson r of one variable with the target."""
    n, r = pearson(F.col(column).cast("double"), target.cast("double"))
    return df.agg(F.lit(column).alias("variable"), F.lit(target_name).alias("target"), n.cast("long").alias("n"), r.alias("r"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson matrix of numeric columns, all ordered pairs.

    Two scans: the column means, then the sums of the mean-centred values and of their
    products. Centring keeps the sums of squares well conditioned. Rows are added up
    apart by which of their values are missing, in few groups as a rule; a pair then
    takes the sums of the groups that have both its values.
    """
    cols = columns or numeric_columns(df)
    vals = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols]
    means = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)]).first()
    centred = df.select(*[(v - F.lit(float(means[f"m{i}"] or 0.0))).alias(f"x{i}") for i, v in enumerate(vals)])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    groups = centred.groupBy(*[F.isnull(f"x{i}").alias(f"no{i}") for i in range(len(cols))]).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"x{i}").alias(f"s{i}") for i in range(len(cols))],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in pairs],
    )
    records = [
        F.struct(
            F.lit(k).alias("k"),
            F.col("n"),
            F.col(f"s{i}").alias("sx"),
            F.col(f"s{j}").alias("sy"),
            F.col(f"s{i}_{i}").alias("sxx"),
            F.col(f"s{j}_{j}").alias("syy"),
            F.col(f"s{i}_{j}").alias("sxy"),
        )
        for k, (i, j) in enumerate(pairs)
    ]
    both = groups.select(F.inline(F.array(*records))).where("sxy is not null")
    sums = both.groupBy("k").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n").cast("double")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (F.col("n") >= 2) & (vx > 0) & (vy > 0)
    r = F.when(F.col("diag"), F.lit(1.0)).otherwise(F.least(F.greatest(cxy / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))
    grid = df.sparkSession.createDataFrame(
        [(a, b, pairs.index((min(i, j), max(i, j))), i == j) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "a string, b string, k int, diag boolean",
    )
    return grid.join(F.broadcast(sums), "k", "left").select("a", "b", F.when(ok, r).alias("r"))


def claim_target(count: str = "claim_count") -> Column:
    return claim_indicator(count)


__all__ = [
    "approx_numeric_profile",
    "categorical_profile",
    "category_exposure",
    "correlation_matrix",
    "describe_table",
    "equal_width_edges",
    "feature_summary",
    "guess_columns",
    "histogram",
    "missing_rates",
    "numeric_profile",
    "role_stats",
    "table_overview",
    "target_by_bin",
    "target_by_level",
    "target_correlation",
    "weighted_histogram",
]
