"""One table over all rating factors: every row counts once for each factor, under
its level (text) or its bin (numbers).

The rows are expanded inside the scan and combined before the shuffle, so all
factors take one pass, and what is shuffled is as small as the table of levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimfreq.functions.columns import nan_to_null
from claimfreq.operators.binning import long_values, quantile_edges, right_closed_bin
from claimfreq.operators.evaluate import one_way_rows

MODEL_RATES = {"pred_poi": "rate_poisson", "pred_neb": "rate_negbin", "pred_gbm": "rate_gbm"}


def by_factor(df: DataFrame, text: list[str], edges: dict[str, list[float]], *keep: Column | str) -> DataFrame:
    """For each row and factor: feature, level (of text), bin and value (of numbers), and
    the columns `keep`. A missing value has neither level nor bin."""
    null = F.lit(None)
    each = [_entry(f, F.col(f).cast("string"), null, null) for f in text]
    for f, known in edges.items():
        value = nan_to_null(F.col(f).cast("double"))
        each.append(_entry(f, null, right_closed_bin(value, known), value))
    return df.select(*keep, F.inline(F.array(*each)))


def _entry(feature: str, level: Column, number: Column, value: Column) -> Column:
    columns = {"feature": F.lit(feature), "level": level.cast("string"), "bin": number.cast("int"), "value": value.cast("double")}
    return F.struct(*[c.alias(name) for name, c in columns.items()])


def bounds(edges: dict[str, list[float]]) -> tuple[Column, Column]:
    """The edges below and above the column `bin` of the column `feature`."""
    known = {f: e for f, e in edges.items() if e}
    if not known:
        return F.lit(None).cast("double"), F.lit(None).cast("double")
    table = F.create_map(*[x for f, e in known.items() for x in (F.lit(f), F.array(*[F.lit(float(v)) for v in (e if len(e) > 1 else e * 2)]))])
    own = F.try_element_at(table, F.col("feature"))
    return tuple(F.when(F.col("bin").isNotNull(), F.try_element_at(own, F.col("bin") + i)) for i in (1, 2))


def severity_by_level(port: DataFrame, text: list[str], numeric: list[str], q: int = 10) -> DataFrame:
    """Number of policies, those with a positive claim amount, the amount they were paid
    and its mean, per level or quantile bin of every factor. Rows without a value are one
    more row of their factor."""
    edges = quantile_edges(port, numeric, q)
    paid = F.col("claim_amount") > 0
    lo, hi = bounds(edges)
    totals = by_factor(port, text, edges, "claim_amount").groupBy("feature", "level", "bin").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count(F.when(paid, 1)).alias("paid_policies"),
        F.coalesce(F.sum(F.when(paid, F.col("claim_amount"))), F.lit(0.0)).alias("paid_amount"),
    )
    mean = F.coalesce(F.try_divide("paid_amount", "paid_policies"), F.lit(0.0))
    return totals.select(
        "feature", "level", "bin", lo.alias("lo"), hi.alias("hi"), "policies", "paid_policies", "paid_amount", mean.alias("mean_paid_amount")
    )


def risk_by_variable(port: DataFrame, target: Column, text: list[str], numeric: list[str], bins: int = 5, most_levels: int = 10) -> DataFrame:
    """Exposure-weighted mean of `target` for each group of every variable. A number with
    more than `most_levels` distinct values is cut into quantile bins; otherwise each
    value is a group. Groups are numbered by value, and missing values are left out."""
    values = long_values(port, numeric).where("value IS NOT NULL").groupBy("feature", "value").agg(F.lit(1).alias("one"))
    few = values.groupBy("feature").agg(F.count("*").alias("n"), F.min("value")).where(F.col("n") <= most_levels).select("feature")
    levels: dict[str, list[float]] = {}
    for r in values.join(F.broadcast(few), "feature").collect():
        levels.setdefault(r["feature"], []).append(r["value"])
    binned = [f for f in numeric if f not in levels]
    # with its least value twice, a list of values is a list of edges with one value in each bin
    edges = quantile_edges(port, binned, bins, fallback="none") | {f: sorted([min(v), *v]) for f, v in levels.items()}
    lo, hi = bounds(edges)
    is_level = F.col("feature").isin(*text, *levels)
    groups = (
        by_factor(port, text, edges, "exposure", target.alias("target")).where("level IS NOT NULL OR bin IS NOT NULL")
        .groupBy("feature", "level", "bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("exposure").alias("exposure_sum"),
            F.sum(F.col("target") * F.col("exposure")).alias("weighted"),
            F.avg("target").alias("mean"),
        )
    )
    position = F.row_number().over(Window.partitionBy("feature").orderBy("bin", "level")) - 1
    return groups.select(
        F.col("feature").alias("variable"),
        position.alias("position"),
        F.when(is_level, "level").otherwise("bin").alias("kind"),
        "level",
        F.when(is_level, hi).otherwise(lo).alias("lo"),
        hi.alias("hi"),
        "n",
        "exposure_sum",
        F.when(F.col("exposure_sum") > 0, F.col("weighted") / F.col("exposure_sum")).otherwise(F.col("mean")).alias("avg_target"),
    )


def one_way_tables(scored: DataFrame, text: list[str], numeric: list[str], top: int = 15, q: int = 10, other: str = "__OTHER__") -> DataFrame:
    """Exposure, observed and predicted frequencies of scored policies for every factor.

    Of a text factor the `top` levels with most rows are kept (ties by value, null last)
    and the others pooled; numbers are cut into quantile bins of their own values."""
    rows = one_way_rows(scored)
    edges = quantile_edges(rows, numeric, q, fallback="none")
    sums = {"exposure": F.sum("exposure"), "claims": F.sum("claim_count"), "n": F.count(F.lit(1))}
    sums |= {name: F.sum(F.col(rate) * F.col("exposure")) for name, rate in MODEL_RATES.items()}
    sums |= {"value_min": F.min("value"), "value_max": F.max("value")}
    levels = (
        by_factor(rows, text, edges, "exposure", "claim_count", *MODEL_RATES.values())
        .where(F.col("feature").isin(*text) | F.col("bin").isNotNull())
        .groupBy("feature", "level", "bin")
        .agg(*[s.alias(name) for name, s in sums.items()])
    )
    order = Window.partitionBy("feature").orderBy(F.desc("n"), F.col("level").asc_nulls_last())
    kept = levels.where(F.col("feature").isin(*text)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    kept = F.broadcast(kept.select(F.col("feature").alias("kept_feature"), F.col("level").alias("kept_level")))
    same = (F.col("feature") == F.col("kept_feature")) & F.col("level").eqNullSafe(F.col("kept_level"))
    pooled = F.when(F.col("kept_feature").isNotNull() | F.col("bin").isNotNull(), F.col("level")).otherwise(other)
    again = {name: F.min if name == "value_min" else F.max if name == "value_max" else F.sum for name in sums}
    totals = (
        levels.join(kept, same, "left").withColumn("level", pooled)
        .groupBy("feature", "level", "bin").agg(*[f(name).alias(name) for name, f in again.items()])
    )
    return totals.select(
        "feature",
        "level",
        "bin",
        "exposure",
        (F.col("claims") / F.greatest("exposure", F.lit(1e-12))).alias("observed_rate"),
        *[F.when(F.col("exposure") != 0, F.col(name) / F.col("exposure")).alias(name) for name in MODEL_RATES],
        "n",
        "value_min",
        "value_max",
    )
