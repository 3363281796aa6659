"""How far the distributions of features have moved between two tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfreq.functions.columns import nan_to_null
from claimfreq.operators.binning import quantile_edges, right_closed_bin

#: Shares below this count as this, so that a group found in one table only stays finite.
LEAST_SHARE = 1e-4


def feature_drift(base: DataFrame, new: DataFrame, numeric: list[str], text: list[str], q: int = 10) -> DataFrame:
    """One row per feature: missing_base and missing_new, the shares of null values;
    unseen_new, the share of new rows whose value is no base level or lies outside the
    base's range; and psi, the population stability index.

    Groups are the values of a text feature and the base's quantile bins of a numeric
    one, where values outside join the outermost bins; null is a group of its own. With
    an empty table, what needs its shares is null.

    Each table is read once and reduced to counts per value, which give both the bins
    and the shares. Only the small result is kept afterwards.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = _values(base, numeric, text).select("*", one.alias("base"), none.alias("new")).unionByName(
        _values(new, numeric, text).select("*", none.alias("base"), one.alias("new"))
    )
    values = both.groupBy("feature", "number", "text").agg(F.sum("base").alias("base"), F.sum("new").alias("new")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = values.where("base > 0").select("base", *[F.when(F.col("feature") == f, F.col("number")).alias(f) for f in numeric])
        found = _drift(values, quantile_edges(known, numeric, q, count="base"), text)
        names = base.sparkSession.createDataFrame([(f,) for f in [*numeric, *text]], "feature string")
        result = names.join(found, "feature", "left")
        return base.sparkSession.createDataFrame(result.collect(), result.schema)
    finally:
        values.unpersist()


def _values(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """(feature, number, text) of every value of `df`; one of the two is null."""
    each = [_entry(f, nan_to_null(F.col(f).cast("double")), F.lit(None)) for f in numeric]
    each += [_entry(f, F.lit(None), F.col(f)) for f in text]
    return df.select(F.inline(F.array(*each)))


def _entry(feature: str, number: Column, text: Column) -> Column:
    return F.struct(F.lit(feature).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))


def _drift(values: DataFrame, edges: dict[str, list[float]], text: list[str]) -> DataFrame:
    """The measures of each feature from the counts of its values in both tables."""
    group, outside = F.col("text"), F.lit(False)
    for feature, known in edges.items():
        here = F.col("feature") == feature
        group = F.when(here, _bin(F.col("number"), known).cast("string")).otherwise(group)
        outside = F.when(here, _outside(F.col("number"), known)).otherwise(outside)
    counts = values.groupBy("feature", group.alias("group")).agg(
        F.sum("base").alias("base"),
        F.sum("new").alias("new"),
        F.sum(F.when(outside, F.col("base") + F.col("new")).otherwise(0)).alias("outside"),
    )
    totals = values.groupBy("feature").agg(F.sum("base").alias("all_base"), F.sum("new").alias("all_new"))
    p_base, p_new = (F.greatest(F.try_divide(side, f"all_{side}"), F.lit(LEAST_SHARE)) for side in ("base", "new"))
    # a text value is unseen if the base has none of it; for numbers `outside` says so
    unseen = F.when(F.col("feature").isin(*text) & F.col("group").isNotNull() & (F.col("base") == 0), F.col("new")).otherwise(F.col("outside"))
    share = lambda count, side: F.try_divide(F.sum(count), F.first(f"all_{side}"))
    missing = {side: share(F.when(F.col("group").isNull(), F.col(side)).otherwise(0), side) for side in ("base", "new")}
    both_filled = (F.first("all_base") > 0) & (F.first("all_new") > 0)
    # one row of totals per feature, however many values there are
    return (
        counts.join(F.broadcast(totals), "feature").groupBy("feature")
        .agg(
            missing["base"].alias("missing_base"),
            missing["new"].alias("missing_new"),
            share(unseen, "new").alias("unseen_new"),
            F.when(both_filled, F.sum((p_new - p_base) * F.log(p_new / p_base))).alias("psi"),
        )
    )


def _bin(value: Column, edges: list[float]) -> Column:
    """The value's bin. A feature with fewer than two edges has one bin for all values."""
    return right_closed_bin(value, edges, clamp=True) if len(edges) > 1 else F.when(value.isNotNull(), 0)


def _outside(value: Column, edges: list[float]) -> Column:
    return (value < edges[0]) | (value > edges[-1]) if edges else value.isNotNull()
