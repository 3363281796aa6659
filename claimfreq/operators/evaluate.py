"""Model evaluation on a scored book: deviance, rates, Lorenz/Gini, gains,
calibration, AUC, one-way tables.

Every metric works on the *long form* of the scored book, one row per
(policy, model), so the three models are evaluated by one plan grouped by
model instead of three separate passes. Ranking metrics share the distributed
prefix sum of `claimfreq.operators.ordered`; exposure and claim counts are
accumulated in exact decimals so that threshold and bin-edge comparisons are
not moved by floating-point drift.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfreq.functions.columns import EXACT, RATE_FLOOR, claim_indicator, rate
from claimfreq.operators.binning import equal_width_histogram, even_probs, right_closed_bin
from claimfreq.operators.ordered import exact_quantiles, running_totals

MODELS = ("poisson", "negbin", "gbm")
REQUIRED_PREDICTION_COLUMNS = ["policy_id", "exposure", "claim_count", "yhat_poisson", "yhat_negbin", "yhat_gbm"]
GAINS_THRESHOLDS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0)
TOPK_SHARES = (0.05, 0.1, 0.2, 0.3, 0.5)


# --------------------------------------------------------------------- inputs


def select_split(preds: DataFrame, split: str | None = "test") -> DataFrame:
    """Check the scored book's columns and keep one split.

    Fails naming the missing columns; an absent `split` column counts as
    'test' on every row. The match is exact and case-sensitive; NULL is no split.
    """
    missing = [c for c in REQUIRED_PREDICTION_COLUMNS if c not in preds.columns]
    if missing:
        raise ValueError(f"scored book lacks required columns: {', '.join(missing)}")
    if "split" not in preds.columns:
        preds = preds.withColumn("split", F.lit("test"))
    if split is None:
        return preds
    return preds.filter(F.col("split") == F.lit(split))


def add_rates(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Observed rate y/max(e, 1e-9) and per model max(yhat/max(e, 1e-9), 1e-12);
    NULL when an input is NULL."""
    cols = {"rate_obs": rate("claim_count", "exposure", floor=None)}
    for m in models:
        cols[f"rate_{m}"] = rate(f"yhat_{m}", "exposure")
    return preds.withColumns(cols)


def union_labelled(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Long form: one row per (policy, model) with a non-null score.

    Built with one `explode` over the scored rows, so the book is scanned once
    whatever the number of models.
    """
    stacked = preds.select(
        "policy_id",
        "split",
        "exposure",
        "claim_count",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"yhat_{m}").alias("yhat")) for m in models])
        ).alias("_m"),
    )
    return stacked.filter(F.col("_m.yhat").isNotNull()).select(
        "policy_id", "split", F.col("_m.model").alias("model"), "exposure", "claim_count", F.col("_m.yhat").alias("yhat")
    )


def evaluation_rows(preds: DataFrame, models: tuple[str, ...] = MODELS, need_exposure: bool = True) -> DataFrame:
    """Long-form rows usable for a model: non-null claim count and score (and
    exposure unless `need_exposure` is False), with the model's rate."""
    long = union_labelled(preds, models).filter(F.col("claim_count").isNotNull())
    if need_exposure:
        long = long.filter(F.col("exposure").isNotNull())
    return long.withColumn("rate", rate("yhat", "exposure"))


def _model_frame(spark, models: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(m,) for m in models], "model string")


# ------------------------------------------------------------ simple metrics


def poisson_deviance_expr(y: Column, mu: Column) -> Column:
    """2*(y*ln(y/mu) - y + mu), the log term 0 when y = 0."""
    return F.lit(2.0) * (F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - y + mu)


def poisson_deviance(preds: DataFrame, models: tuple[str, ...] = MODELS, partition_by: list[str] | None = None) -> DataFrame:
    """Unweighted mean Poisson deviance of each model's counts, mu >= 1e-12.

    Rows need a claim count and a score; exposure is not used."""
    keys = partition_by or []
    long = union_labelled(preds, models).filter(F.col("claim_count").isNotNull())
    mu = F.greatest(F.col("yhat"), F.lit(RATE_FLOOR))
    return long.groupBy(*keys, "model").agg(
        F.avg(poisson_deviance_expr(F.col("claim_count"), mu)).alias("value"), F.count(F.lit(1)).alias("n")
    ).select(*keys, F.lit("poisson_deviance").alias("metric"), "model", "value", "n")


def weighted_rate(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Observed Y/E and each model's exposure-weighted predicted rate; 0.0 when
    the exposure sum is <= 0 or a model has no scores."""
    base = preds.filter(F.col("exposure").isNotNull() & F.col("claim_count").isNotNull())
    observed = base.agg(
        F.lit("observed").alias("model"),
        F.when(F.sum("exposure") > 0, F.sum("claim_count") / F.sum("exposure")).otherwise(F.lit(0.0)).alias("rate"),
    )
    long = evaluation_rows(base, models)
    predicted = long.groupBy("model").agg(
        F.when(F.sum("exposure") > 0, F.sum(F.col("rate") * F.col("exposure")) / F.sum("exposure"))
        .otherwise(F.lit(0.0))
        .alias("rate")
    )
    predicted = _model_frame(preds.sparkSession, models).join(predicted, "model", "left").withColumn("rate", F.coalesce("rate", F.lit(0.0)))
    ordered = observed.unionByName(predicted)
    order = F.array(*[F.lit(m) for m in ("observed", *models)])
    return ordered.orderBy(F.array_position(order, F.col("model")))


def log_loss(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Unweighted binary log-loss of rate as a claim probability (clipped to
    [1e-15, 1-1e-15]) against claim_count > 0; deviance = 2*n*log_loss."""
    long = evaluation_rows(preds, models)
    p = F.least(F.greatest(F.col("rate"), F.lit(1e-15)), F.lit(1 - 1e-15))
    t = claim_indicator("claim_count")
    ll = -(t * F.log(p) + (F.lit(1) - t) * F.log(F.lit(1.0) - p))
    agg = long.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(ll).alias("log_loss"))
    return _model_frame(long.sparkSession, models).join(agg, "model", "left").select(
        "model",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "log_loss",
        (F.lit(2.0) * F.col("n") * F.col("log_loss")).alias("deviance"),
    )


def regression_error(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Unweighted MSE and RMSE of each model's count; exposure is not used."""
    long = union_labelled(preds, models).filter(F.col("claim_count").isNotNull())
    agg = long.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("claim_count") - F.col("yhat"), 2)).alias("mse")
    )
    return _model_frame(long.sparkSession, models).join(agg, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mse", F.sqrt("mse").alias("rmse")
    )


# ---------------------------------------------------------- ranking metrics


def _ranked(long: DataFrame, descending: bool, keys: list[str]):
    """Running exposure, claims and row count in rate order per (keys, model)."""
    score = (-F.col("rate")) if descending else F.col("rate")
    prepared = long.withColumn("_score", score).withColumn("_e", F.col("exposure").cast(EXACT)).withColumn(
        "_y", F.col("claim_count").cast(EXACT)
    )
    return running_totals(
        prepared,
        "_score",
        "policy_id",
        {"ce": F.col("_e"), "cy": F.col("_y"), "point": F.lit(1).cast("long")},
        [*keys, "model"],
    )


def _with_totals(rt, keys: list[str]) -> DataFrame:
    totals = rt.totals.select(
        *keys, "model", F.col("ce").alias("E"), F.col("cy").alias("Y"), F.col("point").alias("n")
    )
    # one row per (group, model): a bounded broadcast
    return rt.rows.join(F.broadcast(totals), [*keys, "model"], "inner")


def lorenz_curve(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Exposure Lorenz curve per model: rate ascending, ties by policy_id;
    (cumulative exposure / E, cumulative claims / max(Y, 1e-12)), preceded by
    the origin. With E = 0 only the origin is given."""
    long = evaluation_rows(preds, models)
    rows = _with_totals(_ranked(long, False, []), [])
    points = rows.filter(F.col("E") != 0).select(
        "model",
        F.col("point").cast("long").alias("point"),
        (F.col("ce").cast("double") / F.col("E").cast("double")).alias("cx"),
        (F.col("cy").cast("double") / F.greatest(F.col("Y").cast("double"), F.lit(1e-12))).alias("cy"),
    )
    origin = _model_frame(long.sparkSession, models).select(
        "model", F.lit(0).cast("long").alias("point"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy")
    )
    return origin.unionByName(points)


def gini(preds: DataFrame, models: tuple[str, ...] = MODELS, partition_by: list[str] | None = None) -> DataFrame:
    """Exposure-weighted Gini 1 - sum e*(2C - y)/(E*Y), equal to one minus twice
    the trapezoid area under the Lorenz curve; NULL when E or Y is 0."""
    keys = partition_by or []
    long = evaluation_rows(preds, models)
    rows = _with_totals(_ranked(long, False, keys), keys)
    term = F.col("exposure") * (F.lit(2.0) * F.col("cy").cast("double") - F.col("claim_count"))
    agg = rows.groupBy(*keys, "model").agg(
        F.first("n").alias("n"), F.sum(term).alias("_s"), F.first("E").alias("E"), F.first("Y").alias("Y")
    )
    return agg.select(
        *keys,
        "model",
        F.col("n").cast("long").alias("n"),
        F.when(
            (F.col("E") != 0) & (F.col("Y") != 0),
            F.lit(1.0) - F.col("_s") / (F.col("E").cast("double") * F.col("Y").cast("double")),
        ).alias("gini"),
    )


def _prefix_capture(preds: DataFrame, shares: tuple[float, ...], models: tuple[str, ...]) -> DataFrame:
    """For each share p: exposure and claims of the whole riskiest rows whose
    inclusive running exposure is <= p*E, compared exactly in decimals."""
    long = evaluation_rows(preds, models)
    rows = _with_totals(_ranked(long, True, []), [])
    aggs = []
    for i, p in enumerate(shares):
        lim = F.col("E") * F.lit(Decimal(str(p)))
        inside = F.col("ce") <= lim
        aggs.append(F.sum(F.when(inside, F.col("_e"))).alias(f"_e{i}"))
        aggs.append(F.sum(F.when(inside, F.col("_y"))).alias(f"_y{i}"))
    agg = rows.groupBy("model").agg(F.first("E").alias("E"), F.first("Y").alias("Y"), *aggs)
    per_share = agg.select(
        "model",
        "E",
        "Y",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(float(p)).alias("share"),
                        F.coalesce(F.col(f"_e{i}"), F.lit(0).cast(EXACT)).cast("double").alias("pe"),
                        F.coalesce(F.col(f"_y{i}"), F.lit(0).cast(EXACT)).cast("double").alias("py"),
                    )
                    for i, p in enumerate(shares)
                ]
            )
        ).alias("_s"),
    )
    full = _model_frame(long.sparkSession, models).select(
        "model", F.explode(F.array(*[F.lit(float(p)) for p in shares])).alias("share")
    )
    return full.join(per_share.select("model", "E", "Y", "_s.*"), ["model", "share"], "left")


def gains_table(preds: DataFrame, models: tuple[str, ...] = MODELS, thresholds: tuple[float, ...] = GAINS_THRESHOLDS) -> DataFrame:
    """Share of exposure and claims captured by each model's riskiest policies
    (rate descending, ties by policy_id) at fixed exposure thresholds."""
    cap = _prefix_capture(preds, thresholds, models)
    e = F.col("E").cast("double")
    return cap.select(
        "model",
        F.col("share").alias("threshold_expo_share"),
        F.when(e > 0, F.coalesce(F.col("pe"), F.lit(0.0)) / e).otherwise(F.lit(0.0)).alias("expo_share"),
        F.when(e > 0, F.coalesce(F.col("py"), F.lit(0.0)) / F.greatest(F.col("Y").cast("double"), F.lit(1e-12)))
        .otherwise(F.lit(0.0))
        .alias("claim_share"),
    )


def topk_capture(preds: DataFrame, models: tuple[str, ...] = MODELS, shares: tuple[float, ...] = TOPK_SHARES) -> DataFrame:
    """Absolute exposure and claims in each model's riskiest k share of exposure."""
    cap = _prefix_capture(preds, shares, models)
    e = F.col("E").cast("double")
    ok = e > 0
    return cap.select(
        "model",
        F.col("share").alias("k_expo"),
        F.when(ok, F.coalesce(F.col("pe"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("expo"),
        F.when(ok, F.coalesce(F.col("py"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("claims"),
        F.when(ok, F.coalesce(F.col("py"), F.lit(0.0)) / F.greatest(F.col("Y").cast("double"), F.lit(1e-12)))
        .otherwise(F.lit(0.0))
        .alias("claim_share"),
    )


def equal_exposure_bins(preds: DataFrame, n_bins: int, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Rate ascending into equal-exposure bins: bin = min(n-1, floor(n*ce/E)),
    evaluated exactly as the number of i in 1..n-1 with i*E <= n*ce (a row ending
    on an edge goes to the upper bin). Per (model, bin): exposure, claims,
    predicted claims, rows and the model's total exposure."""
    long = evaluation_rows(preds, models)
    rows = _with_totals(_ranked(long, False, []), []).filter(F.col("E") > 0)
    nce = F.col("ce") * F.lit(n_bins)
    b = F.lit(0)
    for i in range(1, n_bins):
        b = b + F.when(F.col("E") * F.lit(i) <= nce, 1).otherwise(0)
    return rows.groupBy("model", b.cast("int").alias("bin")).agg(
        F.sum("_e").cast("double").alias("exposure"),
        F.sum("_y").cast("double").alias("claims"),
        F.sum(F.col("rate") * F.col("exposure")).alias("pred_claims"),
        F.count(F.lit(1)).alias("n"),
        F.first("E").cast("double").alias("E"),
    )


def _calibration_rates(binned: DataFrame) -> list[Column]:
    return [
        (F.col("claims") / F.greatest(F.col("exposure"), F.lit(1e-12))).alias("observed_rate"),
        F.when(F.col("exposure") != 0, F.col("pred_claims") / F.col("exposure")).alias("pred_rate"),
    ]


def decile_calibration(preds: DataFrame, models: tuple[str, ...] = MODELS, n_bins: int = 10) -> DataFrame:
    """Observed against predicted frequency in equal-exposure bins of rate."""
    binned = equal_exposure_bins(preds, n_bins, models)
    out = binned.select("model", "bin", "exposure", *_calibration_rates(binned), F.col("n").cast("long"))
    return out.withColumn("abs_err", F.abs(F.col("observed_rate") - F.col("pred_rate"))).select(
        "model", "bin", "exposure", "observed_rate", "pred_rate", "n", "abs_err"
    )


def calibration_spectrum(preds: DataFrame, models: tuple[str, ...] = MODELS, n_bins: int = 20) -> DataFrame:
    """Twenty equal-exposure bins with each bin's share of exposure."""
    binned = equal_exposure_bins(preds, n_bins, models)
    return binned.select(
        "model",
        "bin",
        "exposure",
        (F.col("exposure") / F.greatest(F.col("E"), F.lit(1e-12))).alias("exposure_share"),
        *_calibration_rates(binned),
        F.col("n").cast("long"),
    )


def extreme_bins(spectrum: DataFrame) -> DataFrame:
    """Lowest and highest non-empty bin of each model, tagged."""
    vals = F.struct(*[c for c in spectrum.columns if c != "model"])
    agg = spectrum.groupBy("model").agg(
        F.min_by(vals, F.col("bin")).alias("lowest"), F.max_by(vals, F.col("bin")).alias("highest")
    )
    stacked = agg.select(
        "model",
        F.explode(
            F.array(
                F.struct(F.lit("lowest").alias("tag"), F.col("lowest").alias("v")),
                F.struct(F.lit("highest").alias("tag"), F.col("highest").alias("v")),
            )
        ).alias("_t"),
    )
    return stacked.select("model", "_t.tag", "_t.v.*")


def population_lorenz(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Cumulative claim share against share of policies, score descending, ties
    by policy_id; exposure unused. x = i/n; y = C_i / total, or C_i if the total is 0."""
    long = union_labelled(preds, models).filter(F.col("claim_count").isNotNull())
    prepared = long.withColumn("_score", -F.col("yhat")).withColumn("_y", F.col("claim_count").cast(EXACT))
    rt = running_totals(
        prepared, "_score", "policy_id", {"cy": F.col("_y"), "point": F.lit(1).cast("long")}, ["model"]
    )
    totals = rt.totals.select("model", F.col("cy").alias("Y"), F.col("point").alias("n"))
    rows = rt.rows.join(F.broadcast(totals), "model", "inner")
    return rows.select(
        "model",
        F.col("point").cast("long").alias("point"),
        (F.col("point").cast("double") / F.col("n").cast("double")).alias("x"),
        F.when(F.col("Y") != 0, F.col("cy").cast("double") / F.col("Y").cast("double"))
        .otherwise(F.col("cy").cast("double"))
        .alias("y"),
    )


def binary_auc(long: DataFrame, score: str, label: Column, keys: list[str]) -> DataFrame:
    """Unweighted AUC per group of `keys` (ties count one half) by the
    Mann-Whitney sum over distinct scores: (keys..., n_pos, n_neg, auc)."""
    per_score = long.groupBy(*keys, score).agg(
        F.sum(label).cast("long").alias("pos"), F.sum(F.lit(1) - label).cast("long").alias("neg")
    )
    rt = running_totals(per_score, score, None, {"cneg": F.col("neg")}, keys)
    agg = rt.rows.groupBy(*keys).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * ((F.col("cneg") - F.col("neg")).cast("double") + F.lit(0.5) * F.col("neg"))).alias("_u"),
    )
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *keys, "n_pos", "n_neg", F.when(ok, F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc")
    )


def roc_auc(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Unweighted AUC of each model's rate for claim_count > 0, ties counting
    one half; gini_auc = 2*auc - 1. NULL when a class is absent."""
    long = evaluation_rows(preds, models)
    agg = binary_auc(long, "rate", claim_indicator("claim_count"), ["model"])
    out = _model_frame(long.sparkSession, models).join(agg, "model", "left").select(
        "model",
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        "auc",
    )
    return out.withColumn("gini_auc", F.lit(2.0) * F.col("auc") - F.lit(1.0))


def rate_density(preds: DataFrame, models: tuple[str, ...] = MODELS, bins: int = 60, trim: float = 0.99) -> DataFrame:
    """Density histogram of each model's rates after dropping rates above their
    exact (interpolated) `trim` quantile: count / (kept * width) per bin."""
    long = evaluation_rows(preds, models)
    cut = exact_quantiles(long, "rate", [trim], ["model"]).select("model", F.col("q").alias("_cut"))
    kept = long.join(F.broadcast(cut), "model", "inner").filter(F.col("rate") <= F.col("_cut"))
    hist = equal_width_histogram(kept, "rate", bins, partition_by=["model"])
    return hist.select(
        "model",
        "bin",
        "lo",
        "hi",
        "count",
        (F.col("count").cast("double") / (F.col("total_count").cast("double") * (F.col("hi") - F.col("lo")))).alias("density"),
    )


# ------------------------------------------------------------ per-split view


def split_summary(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Per non-empty split: size, exposure, observed frequency and each model's
    predicted frequency, mean Poisson deviance and Gini on that split."""
    base = preds.filter(F.col("split").isNotNull() & F.col("exposure").isNotNull() & F.col("claim_count").isNotNull())
    head = base.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("exposure").alias("exposure_sum"),
        F.sum("claim_count").alias("_y"),
    ).select(
        "split",
        F.col("n").cast("long"),
        "exposure_sum",
        F.when(F.col("exposure_sum") > 0, F.col("_y") / F.col("exposure_sum")).otherwise(F.lit(0.0)).alias("observed_rate"),
    )
    long = evaluation_rows(base, models)
    pred = long.groupBy("split", "model").agg(
        F.when(F.sum("exposure") > 0, F.sum(F.col("rate") * F.col("exposure")) / F.sum("exposure"))
        .otherwise(F.lit(0.0))
        .alias("pred_rate"),
        F.avg(poisson_deviance_expr(F.col("claim_count"), F.greatest(F.col("yhat"), F.lit(RATE_FLOOR)))).alias("poisson_dev"),
    )
    g = gini(base, models, partition_by=["split"]).select("split", "model", "gini")
    per_model = pred.join(g, ["split", "model"], "left")
    wide = per_model.groupBy("split").pivot("model", list(models)).agg(
        F.first("pred_rate").alias("pred_rate"), F.first("poisson_dev").alias("poisson_dev"), F.first("gini").alias("gini")
    )
    out = head.join(wide, "split", "left")
    return out.select(
        "split",
        "n",
        "exposure_sum",
        "observed_rate",
        *[F.coalesce(F.col(f"{m}_pred_rate"), F.lit(0.0)).alias(f"pred_rate_{m}") for m in models],
        *[F.col(f"{m}_poisson_dev").alias(f"poisson_dev_{m}") for m in models],
        *[F.col(f"{m}_gini").alias(f"gini_{m}") for m in models],
    )


def compare_models(preds: DataFrame, models: tuple[str, ...] = MODELS) -> DataFrame:
    """Test metrics side by side, one column per model, in a fixed metric order. All but
    the Gini come from one aggregation over the scored rows; deviance and squared error
    also count rows without exposure, which have no rate."""
    rows = union_labelled(preds, models).filter(F.col("claim_count").isNotNull()).withColumn("rate", rate("yhat", "exposure"))
    rated = F.col("rate").isNotNull()
    p, claim = F.least(F.greatest(F.col("rate"), F.lit(1e-15)), F.lit(1 - 1e-15)), claim_indicator("claim_count")
    loss = -(claim * F.log(p) + (F.lit(1) - claim) * F.log(F.lit(1.0) - p))
    exposure = F.sum(F.when(rated, F.col("exposure")))
    measured = rows.groupBy("model").agg(
        F.avg(poisson_deviance_expr(F.col("claim_count"), F.greatest(F.col("yhat"), F.lit(RATE_FLOOR)))).alias("poisson_deviance"),
        F.avg(F.when(rated, loss)).alias("log_loss"),
        F.count(F.when(rated, 1)).alias("n"),
        F.avg(F.pow(F.col("claim_count") - F.col("yhat"), 2)).alias("mse"),
        F.when(exposure > 0, F.sum(F.col("rate") * F.col("exposure")) / exposure).alias("pred_rate"),
    )
    values = {
        "poisson_deviance": F.col("poisson_deviance"),
        "gini": F.col("gini"),
        "log_loss": F.col("log_loss"),
        "binomial_deviance": F.lit(2.0) * F.col("n") * F.col("log_loss"),
        "mse": F.col("mse"),
        "pred_rate": F.coalesce("pred_rate", F.lit(0.0)),
    }
    each = F.array(*[F.struct(F.lit(i).alias("_o"), F.lit(m).alias("metric"), v.alias("value")) for i, (m, v) in enumerate(values.items())])
    by_model = (
        _model_frame(preds.sparkSession, models)
        .join(measured, "model", "left").join(gini(preds, models).select("model", "gini"), "model", "left")
        .select("model", F.inline(each))
    )
    return by_model.groupBy("_o", "metric").pivot("model", list(models)).agg(F.first("value")).orderBy("_o").select("metric", *models)


# -------------------------------------------------------------- one-way view


def _one_way_measures() -> list[Column]:
    e = F.sum("exposure")
    out = [
        e.alias("exposure"),
        (F.sum("claim_count") / F.greatest(e, F.lit(1e-12))).alias("observed_rate"),
    ]
    for m, short in (("poisson", "poi"), ("negbin", "neb"), ("gbm", "gbm")):
        out.append(F.when(e != 0, F.sum(F.col(f"rate_{m}") * F.col("exposure")) / e).alias(f"pred_{short}"))
    out.append(F.count(F.lit(1)).cast("long").alias("n"))
    return out


def one_way_rows(with_features: DataFrame) -> DataFrame:
    """Rows with exposure, claim count and all three scores, plus their rates."""
    keep = F.lit(True)
    for c in ("exposure", "claim_count", "yhat_poisson", "yhat_negbin", "yhat_gbm"):
        keep = keep & F.col(c).isNotNull()
    return add_rates(with_features.filter(keep))


def one_way_categorical(with_features: DataFrame, column: str = "region", top: int = 15, other: str = "__OTHER__") -> DataFrame:
    """Exposure, observed and predicted frequencies per level of `column`; the
    `top` levels by row count are kept (ties by value, NULL last) and the rest
    pooled as `other`. Ordered by exposure descending.

    Level counts are a small aggregate; the top levels travel to the rows as a
    broadcast of at most `top` rows.
    """
    rows = one_way_rows(with_features)
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    top_levels = (
        counts.orderBy(F.col("_n").desc(), F.col(column).asc_nulls_last()).limit(top).select(column, F.lit(True).alias("_top"))
    )
    tagged = rows.join(F.broadcast(top_levels), rows[column].eqNullSafe(top_levels[column]), "left").select(
        rows["*"], F.col("_top")
    )
    level = F.when(F.col("_top"), F.col(column)).otherwise(F.lit(other))
    return tagged.groupBy(level.alias(column)).agg(*_one_way_measures()).orderBy(F.col("exposure").desc(), F.col(column))


def one_way_numeric(with_features: DataFrame, column: str = "driver_age", q: int = 10) -> DataFrame:
    """Exposure, observed and predicted frequencies per quantile bin of
    `column` (right-closed, edges learned on these rows), with the observed
    range per bin. Falls back to equal-width bins when fewer than two edges."""
    from claimfreq.operators.binning import equal_width_edges

    rows = one_way_rows(with_features).filter(F.col(column).isNotNull() & ~F.isnan(column))
    qs = exact_quantiles(rows, column, even_probs(q)).collect()
    edges = sorted(set(r["q"] for r in qs))
    if len(edges) < 2:
        stats = rows.agg(F.min(column), F.max(column), F.count_distinct(column)).first()
        if stats[0] is None:
            edges = []
        else:
            k = max(1, min(q, int(stats[2])))
            edges = equal_width_edges(float(stats[0]), float(stats[1]), k) if stats[0] != stats[1] else [float(stats[0])]
    b = right_closed_bin(F.col(column), edges)
    out = rows.withColumn("bin", b).filter(F.col("bin").isNotNull()).groupBy("bin").agg(
        *_one_way_measures(),
        F.min(column).cast("double").alias(f"{column}_min"),
        F.max(column).cast("double").alias(f"{column}_max"),
    )
    return out.select(F.col("bin").cast("int"), *[c for c in out.columns if c != "bin"]).orderBy(f"{column}_min")


def paired_calibration(
    preds: DataFrame,
    target: str = "claim_count",
    reference: str = "yhat_poisson",
    other: str = "yhat_gbm",
    q: int = 10,
) -> DataFrame:
    """Plain means of target and both scores in the same quantile bins of the
    reference score (right-closed, so equal scores share a bin)."""
    rows = preds.filter(F.col(target).isNotNull() & F.col(reference).isNotNull() & F.col(other).isNotNull())
    qs = exact_quantiles(rows, reference, even_probs(q)).collect()
    edges = sorted(set(r["q"] for r in qs))
    binned = rows.withColumn("bin", right_closed_bin(F.col(reference), edges)).filter(F.col("bin").isNotNull())
    return binned.groupBy(F.col("bin").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(target).alias("mean_target"),
        F.avg(reference).alias("mean_glm"),
        F.avg(other).alias("mean_gbm"),
    ).orderBy("bin")


def attach_features(preds: DataFrame, portfolio: DataFrame, features: list[str], key: str = "policy_id") -> DataFrame:
    """Left join of scored rows to rating factors; unmatched rows keep NULLs."""
    return preds.join(portfolio.select(key, *features), key, "left")
