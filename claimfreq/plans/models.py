"""Model jobs on the capped portfolio: GLM fits and tables, boosted trees,
scoring, the end-to-end training job and the model store.

Each function takes a SparkSession and the folder holding the `<name>.parquet`
tables and returns a DataFrame. Fits run as Spark jobs that reduce rows to
small sufficient statistics (GLMs) or histograms (trees).
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import asdict

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.functions.columns import claim_indicator, two_sided_p
from claimfreq.operators import boosting, encode, glm, split
from claimfreq.operators.evaluate import binary_auc, poisson_deviance_expr
from claimfreq.plans.features import changed_policies
from claimfreq.plans.portfolio import capped, uncapped
from claimfreq.sources import tables, versions

NEGBIN_ALPHAS = (0.01, 0.05, 0.1, 0.3, 0.5, 1.0)

# The three boosted-tree configurations of the model search:
# (trees, learning rate, leaves, minimum rows per leaf, L2 penalty).
GBM_CONFIGS = (
    (1200, 0.02, 127, 600, 5.0),
    (2000, 0.02, 255, 800, 10.0),
    (4000, 0.015, 255, 1000, 20.0),
)
GBM_PATIENCE = 100
APP_FEATURES_LINEAR = ["bonus_malus", "driver_age"]
APP_FEATURES_CATEGORICAL = ["fuel", "area"]


# -------------------------------------------------------------------- GLMs


def poisson_rows(df: DataFrame, design: encode.GlmDesign) -> DataFrame:
    return glm.design_rows(df, design, F.col("claim_count"), F.log(F.col("exposure")), None)


def fit_portfolio_poisson(spark: SparkSession, data_dir: str, robust: bool = True):
    port = capped(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    design = encode.learn_glm_design(port)
    fit = glm.fit_glm(poisson_rows(port, design), design, "poisson", robust=robust)
    port.unpersist()
    return design, fit


def glm_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson GLM coefficients (log link, exposure offset) on the capped portfolio."""
    _, fit = fit_portfolio_poisson(spark, data_dir, robust=False)
    rows = [(int(p), n, float(c)) for p, n, c in zip(fit.positions, fit.names, fit.coef)]
    return spark.createDataFrame(rows, "position int, term string, coef double")


def glm_robust_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-based and HC0 sandwich standard errors of the Poisson GLM."""
    _, fit = fit_portfolio_poisson(spark, data_dir)
    se_m, se_r = fit.std_err_model(), fit.std_err_hc0()
    rows = [(int(p), n, _f(a), _f(b)) for p, n, a, b in zip(fit.positions, fit.names, se_m, se_r)]
    return spark.createDataFrame(rows, "position int, term string, std_err_model double, std_err_hc0 double")


def _f(v) -> float | None:
    v = float(v)
    return None if math.isnan(v) or math.isinf(v) else v


def glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson GLM coefficient table with HC0 errors, tests and 95% limits."""
    _, fit = fit_portfolio_poisson(spark, data_dir)
    return glm.coefficient_table(spark, fit, "hc0", with_ci=True)


def glm_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, degrees of freedom, log-likelihood, deviance and Pearson chi-square."""
    _, fit = fit_portfolio_poisson(spark, data_dir, robust=False)
    p = len(fit.positions) - 1
    row = (fit.n, p, fit.n - p - 1, 1.0, fit.loglik, fit.deviance, fit.pearson)
    return spark.createDataFrame(
        [row],
        "n_obs bigint, df_model bigint, df_resid bigint, scale double, log_likelihood double, deviance double, pearson_chi2 double",
    )


def elimination_table(spark: SparkSession, fit: glm.GlmFit) -> DataFrame:
    se = fit.std_err_hc0()
    rows = []
    for j, pos in enumerate(fit.positions):
        s = _f(se[j])
        z = float(fit.coef[j]) / s if s else None
        rows.append((int(pos), fit.names[j], float(fit.coef[j]), s, two_sided_p(z) if z is not None else None))
    return spark.createDataFrame(rows, "position int, term string, coef double, std_err double, pvalue double")


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson GLM after backward elimination on HC0 p-values (p > 0.05 dropped,
    intercept and bonus-malus kept, at most 20 drops)."""
    port = capped(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    design = encode.learn_glm_design(port)
    fit, _ = glm.backward_elimination(poisson_rows(port, design), design)
    port.unpersist()
    return elimination_table(spark, fit)


def glm_negbin(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """NB2 GLM with fixed dispersion: coefficients and model-based errors."""
    port = capped(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    design = encode.learn_glm_design(port)
    fit = glm.fit_glm(poisson_rows(port, design), design, "negbin", alpha=alpha, robust=False)
    port.unpersist()
    se = fit.std_err_model()
    rows = [(int(p), n, float(c), _f(s)) for p, n, c, s in zip(fit.positions, fit.names, fit.coef, se)]
    return spark.createDataFrame(rows, "position int, term string, coef double, std_err double")


def split_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped portfolio rows with exposure > 0, split 70/15/15 stratified on
    having a claim; cached by the caller."""
    port = capped(spark, data_dir).filter(F.col("exposure") > 0).withColumn("has_claim", claim_indicator("claim_count"))
    return split.stratified_split(port, "has_claim")


def valid_deviance(rows: DataFrame, design: encode.GlmDesign, coefs: dict[int, float]) -> float | None:
    mu = glm.predict_count(design, coefs)
    r = rows.agg(F.avg(poisson_deviance_expr(F.col("claim_count").cast("double"), mu))).first()
    return None if r[0] is None else float(r[0])


def alpha_search(train: DataFrame, valid: DataFrame, design: encode.GlmDesign, active: list[int], start: dict[int, float] | None = None):
    """NB fits for every alpha of the grid on the kept columns; returns
    [(alpha, valid deviance, fit)] and the chosen index (Poisson fallback
    appended when every fit fails)."""
    rows = poisson_rows(train, design).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    for a in NEGBIN_ALPHAS:
        try:
            fit = glm.fit_glm(rows, design, "negbin", alpha=a, active=active, start=start, robust=False, persist=False)
            dev = valid_deviance(valid, design, fit.coefs)
            if dev is None or math.isnan(dev):
                raise ValueError("no validation deviance")
            out.append((a, dev, fit))
        except (ArithmeticError, ValueError, np.linalg.LinAlgError):
            out.append((a, None, None))
    rows.unpersist()
    ok = [i for i, (_, d, _) in enumerate(out) if d is not None]
    if ok:
        chosen = min(ok, key=lambda i: (out[i][1], i))
    else:
        fit = glm.fit_glm(poisson_rows(train, design), design, "poisson", active=active, robust=False)
        out.append((None, valid_deviance(valid, design, fit.coefs), fit))
        chosen = len(out) - 1
    return out, chosen


def negbin_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the NB dispersion on the validation split by Poisson deviance."""
    rows = split_portfolio(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    valid = rows.filter(F.col("split") == "valid")
    design = encode.learn_glm_design(train)
    pois, active = glm.backward_elimination(poisson_rows(train, design), design)
    results, chosen = alpha_search(train, valid, design, active, pois.coefs)
    rows.unpersist()
    data = [(a, d, i == chosen) for i, (a, d, _) in enumerate(results)]
    return spark.createDataFrame(data, "alpha double, valid_deviance double, chosen boolean")


def _app_rows(df: DataFrame) -> DataFrame:
    keep = F.lit(True)
    for c in APP_FEATURES_LINEAR + APP_FEATURES_CATEGORICAL:
        keep = keep & F.col(c).isNotNull()
    return df.filter(keep)


def _app_design(df: DataFrame) -> encode.GlmDesign:
    return encode.GlmDesign(list(APP_FEATURES_LINEAR), {}, encode.learn_levels(df, APP_FEATURES_CATEGORICAL))


def _term_table(spark, fit: glm.GlmFit) -> DataFrame:
    se = fit.std_err_model()
    rows = []
    for j, name in enumerate(fit.names):
        s = _f(se[j])
        c = float(fit.coef[j])
        z = c / s if s else None
        rows.append((name, c, s, z, two_sided_p(z) if z is not None else None))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, z double, pvalue double")


def glm_binomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic GLM of the claim indicator, exposure as frequency weight."""
    rows = _app_rows(capped(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    design = _app_design(rows)
    enc = glm.design_rows(rows, design, claim_indicator("claim_count"), None, F.col("exposure"))
    fit = glm.fit_glm(enc, design, "binomial", robust=False)
    rows.unpersist()
    return _term_table(spark, fit)


def glm_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted linear model of the claim amount."""
    rows = _app_rows(capped(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    design = _app_design(rows)
    enc = glm.design_rows(rows, design, F.col("claim_amount"), None, F.col("exposure"))
    fit = glm.fit_glm(enc, design, "gaussian", robust=False)
    rows.unpersist()
    return _term_table(spark, fit)


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic GLM fitted on the older 80% of policies, scoring the newer 20%."""
    port = split.split_by_quantile(capped(spark, data_dir), "policy_id", 0.8)
    rows = _app_rows(port).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("role") == "train")
    design = _app_design(train)
    enc = glm.design_rows(train, design, claim_indicator("claim_count"), None, F.col("exposure"))
    fit = glm.fit_glm(enc, design, "binomial", robust=False)
    test = rows.filter(F.col("role") == "test")
    out = test.select(
        "policy_id", claim_indicator("claim_count").alias("has_claim"), glm.predict_probability(design, fit.coefs).alias("p_glm")
    )
    return out


# ------------------------------------------------------------------ pricing


def fit_severity(port: DataFrame) -> tuple[encode.GlmDesign, glm.GlmFit | None]:
    """Expected cost per claim: a Gamma GLM with log link of claim_amount / claim_count,
    weighted by claim_count, on the rows where both are positive. Without such rows
    there is no fit. Its deviance must settle closely, as the Gamma's steps are not
    Newton steps and the fitted costs should add up to the paid ones."""
    paid = port.filter((F.col("claim_count") > 0) & (F.col("claim_amount") > 0)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        design = _app_design(paid)
        if paid.isEmpty():
            return design, None
        rows = glm.design_rows(paid, design, F.col("claim_amount") / F.col("claim_count"), None, F.col("claim_count"))
        return design, glm.fit_glm(rows, design, "gamma", robust=False, tol=1e-13)
    finally:
        paid.unpersist()


def price_portfolio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pure premium of every policy for a full year: its expected claims (Poisson GLM)
    times the expected cost of one (Gamma GLM). Writes the priced portfolio and the
    coefficients of the severity model, and returns the portfolio read back. If nothing
    was ever paid, severity and premium are null."""
    out = out_dir or tables.work_dir(spark, "pricing", data_dir)
    port = capped(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    design = encode.learn_glm_design(port)
    frequency = glm.fit_glm(poisson_rows(port, design), design, "poisson", robust=False)
    severity_design, severity = fit_severity(port)
    cost = F.exp(severity_design.linear_predictor(severity.coefs)) if severity else F.lit(None).cast("double")
    priced = port.select(
        "policy_id",
        "exposure",
        (glm.predict_count(design, frequency.coefs) / F.col("exposure")).alias("frequency"),
        cost.alias("severity"),
    ).withColumn("pure_premium", F.col("frequency") * F.col("severity"))
    terms = [(int(p), n, float(c)) for p, n, c in zip(severity.positions, severity.names, severity.coef)] if severity else []
    tables.sink_parquet(
        spark.createDataFrame(terms, "position int, term string, coef double").coalesce(1), os.path.join(out, "severity_coefficients")
    )
    path = tables.sink_parquet(priced, os.path.join(out, "priced"))
    port.unpersist()
    return spark.read.parquet(path)


# ------------------------------------------------------------ boosted trees


def tree_inputs(port: DataFrame, levels: dict[str, list[str]], numeric: list[str] | None = None):
    """Encoded tree rows (id, y, w, num, dum) and the binning of the features."""
    numeric = numeric or encode.TREE_NUMERIC
    dummies = [encode.dummy_name(f, lv) for f, lvs in levels.items() for lv in lvs[1:]]
    enc = port.select(
        F.col("policy_id").alias("id"),
        *boosting.encoded_columns(numeric, levels, dummies),
        *[c for c in port.columns if c in ("claim_count", "exposure", "split", "claim_amount", "has_claim", "target")],
    )
    return enc, dummies


def _gbm_state(enc: DataFrame, label, weight, train_flag) -> DataFrame:
    return enc.select("id", label.cast("double").alias("y"), weight.cast("double").alias("w"), "num", "dum", train_flag.alias("tr"))


def poisson_gbm(port: DataFrame, params: boosting.TreeParams, train_flag=None):
    """Fit Poisson trees on a portfolio; returns (model, encoded rows, levels)."""
    levels = encode.learn_levels(port.filter(train_flag) if train_flag is not None else port, encode.CATEGORIES)
    enc, dummies = tree_inputs(port, levels)
    enc = enc.persist(StorageLevel.MEMORY_AND_DISK)
    flag = train_flag if train_flag is not None else F.lit(True)
    fit_rows = enc.filter(F.col("split").isin("train", "valid")) if train_flag is not None else enc
    spec = boosting.learn_bins(port.filter(flag), encode.TREE_NUMERIC, dummies, params.max_bins)
    state = _gbm_state(fit_rows, F.col("claim_count"), F.col("exposure"), flag)
    model = boosting.fit_boosting(state, spec, params)
    return model, enc, levels


# Fitted models are deterministic functions of the input tables and settings, so
# within one Spark application a fit is reused until a file of the tables changes.
_FITS: dict[tuple, object] = {}


def _memo(spark: SparkSession, data_dir: str, what: str, make):
    version = tables.table_version(spark, data_dir, ["policies", "claims"])
    key = (spark.sparkContext.applicationId, data_dir, version, what)
    if key not in _FITS:
        _FITS[key] = make()
    return _FITS[key]


def portfolio_gbm(spark: SparkSession, data_dir: str):
    """The Poisson trees on the whole capped portfolio with the default
    settings: (model, category levels)."""

    def make():
        port = capped(spark, data_dir)
        model, enc, levels = poisson_gbm(port, boosting.TreeParams())
        enc.unpersist()
        return model, levels

    return _memo(spark, data_dir, "portfolio_gbm", make)


def portfolio_gbm_rates(spark: SparkSession, data_dir: str, port: DataFrame | None = None) -> DataFrame:
    model, levels = portfolio_gbm(spark, data_dir)
    enc, _ = tree_inputs(port if port is not None else capped(spark, data_dir), levels)
    return gbm_rates(model, enc)


def gbm_rates(model: boosting.BoostedModel, enc: DataFrame) -> DataFrame:
    scored = boosting.raw_scores(model, enc, ["id"])
    return scored.select(F.col("id").alias("policy_id"), F.greatest(F.exp("f"), F.lit(1e-12)).alias("rate_gbm"))


def gbm_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson boosted trees on claim rates weighted by exposure; fitted rate
    per portfolio policy."""
    return portfolio_gbm_rates(spark, data_dir)


def importance_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total split gain per input column of the Poisson trees."""
    model, _ = portfolio_gbm(spark, data_dir)
    return boosting.importance(spark, model, "gain")


def gbm_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three tree configurations with early stopping on the validation split;
    the lowest validation deviance wins."""
    results = search_results(spark, data_dir)
    data = [
        (i + 1, cfg[0], cfg[1], cfg[2], cfg[3], cfg[4], best, dev, chosen)
        for i, (cfg, best, dev, chosen, _) in enumerate(results)
    ]
    return spark.createDataFrame(
        data,
        "config int, max_trees int, learning_rate double, max_leaves int, min_rows_per_leaf int, l2 double, "
        "best_trees int, valid_deviance double, chosen boolean",
    )


def search_results(spark: SparkSession, data_dir: str):
    """The tree configuration search on the stratified split (memoised)."""

    def make():
        rows = split_portfolio(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
        out = _search(rows)
        rows.unpersist()
        return out

    return _memo(spark, data_dir, "gbm_search", make)


def _search(rows: DataFrame):
    """Fit the configurations of `GBM_CONFIGS` with early stopping on the valid
    rows. The fits are independent, so they are submitted from separate threads
    and their short per-level jobs share the cluster."""
    from concurrent.futures import ThreadPoolExecutor

    train_flag = F.col("split") == "train"

    def run(cfg):
        trees, lr, leaves, min_rows, l2 = cfg
        params = boosting.TreeParams(
            n_trees=trees, learning_rate=lr, num_leaves=leaves, min_data_in_leaf=min_rows, lambda_l2=l2, early_stopping_rounds=GBM_PATIENCE
        )
        model, enc, _ = poisson_gbm(rows, params, train_flag)
        valid = enc.filter(F.col("split") == "valid")
        scored = boosting.raw_scores(model, valid, ["claim_count", "exposure"])
        mu = F.greatest(F.exp("f"), F.lit(1e-12)) * F.col("exposure")
        dev = scored.agg(F.avg(poisson_deviance_expr(F.col("claim_count").cast("double"), mu))).first()[0]
        return [cfg, model.best_iteration, dev, False, model], enc

    with ThreadPoolExecutor(max_workers=len(GBM_CONFIGS)) as pool:
        done = list(pool.map(run, GBM_CONFIGS))
    for _, enc in done:  # all fits read the same cached rows
        enc.unpersist()
    out = [result for result, _ in done]
    ok = [i for i, r in enumerate(out) if r[2] is not None]
    if ok:
        out[min(ok, key=lambda i: (out[i][2], i))][3] = True
    return out


def _app_tree_fit(port: DataFrame, objective: str, label):
    """Trees on bonus-malus, driver age and the fuel and area dummies with
    exposure weights. Every row is used: a missing number counts as 0.0 and a
    missing level as no dummy."""
    rows = port
    levels = encode.learn_levels(rows, APP_FEATURES_CATEGORICAL)
    enc, dummies = tree_inputs(rows, levels, APP_FEATURES_LINEAR)
    enc = enc.withColumn("_label", label)
    params = boosting.TreeParams(
        objective=objective, n_trees=100, learning_rate=0.1, num_leaves=31, min_data_in_leaf=20, lambda_l2=0.0,
        bagging_fraction=1.0, feature_fraction=1.0, max_bins=255,
    )
    enc = enc.persist(StorageLevel.MEMORY_AND_DISK)
    spec = boosting.learn_bins(rows, APP_FEATURES_LINEAR, dummies, params.max_bins)
    state = _gbm_state(enc, F.col("_label"), F.col("exposure"), F.lit(True))
    return boosting.fit_boosting(state, spec, params), enc


def gbm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted classifier of the claim indicator (exposure weights); fitted
    claim probability per policy."""
    port = capped(spark, data_dir).withColumn("has_claim", claim_indicator("claim_count"))
    model, enc = _app_tree_fit(port, "binary", F.col("has_claim"))
    scored = boosting.raw_scores(model, enc, ["id"])
    return scored.select(F.col("id").alias("policy_id"), boosting.link("binary", F.col("f")).alias("p_claim"))


def importance_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of splits per input column of the boosted classifier."""
    port = capped(spark, data_dir).withColumn("has_claim", claim_indicator("claim_count"))
    model, _ = _app_tree_fit(port, "binary", F.col("has_claim"))
    return boosting.importance(spark, model, "splits")


def gbm_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-error boosted trees of the claim amount (exposure weights)."""
    model, enc = _app_tree_fit(capped(spark, data_dir), "regression", F.col("claim_amount"))
    scored = boosting.raw_scores(model, enc, ["id"])
    return scored.select(F.col("id").alias("policy_id"), F.col("f").alias("predicted_amount"))


def holdout_scores(port: DataFrame, target: Column, family: str) -> DataFrame:
    """model ('glm' or 'gbm'), target and score of the newer 20% of policies, by a GLM and
    boosted trees that were fitted on the older 80% with exposure as weight. `target` is
    0 or 1 for the family 'binomial'. Rows that lack a feature are left out."""
    rows = _app_rows(split.split_by_quantile(port, "policy_id", 0.8)).withColumn("target", target.cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = rows.where("role = 'train'"), rows.where("role = 'test'")
    design = _app_design(train)
    encoded = glm.design_rows(train, design, F.col("target"), None, F.col("exposure"))
    fit = glm.fit_glm(encoded, design, family, robust=False)
    predicted = glm.predict_probability(design, fit.coefs) if family == "binomial" else design.linear_predictor(fit.coefs)
    objective = {"binomial": "binary", "gaussian": "regression"}[family]
    trees, train_encoded = _app_tree_fit(train, objective, F.col("target"))
    train_encoded.unpersist()
    columns = boosting.encoded_columns(APP_FEATURES_LINEAR, design.levels, trees.spec.dummies)
    scored = boosting.raw_scores(trees, test.select("target", predicted.alias("glm"), *columns), ["target", "glm"])
    both = F.array(*[F.struct(F.lit(m).alias("model"), c.alias("score")) for m, c in (("glm", F.col("glm")), ("gbm", boosting.link(objective, F.col("f"))))])
    tables.checkpoint_dir(port.sparkSession)
    scores = scored.select("target", F.inline(both)).checkpoint()
    rows.unpersist()
    return scores


def binomial_metrics(scores: DataFrame) -> DataFrame:
    """auc, gini, log_loss and deviance of each model of `holdout_scores`."""
    p, y = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15)), F.col("target")
    losses = scores.groupBy("model").agg(F.count("*").alias("n"), F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))
    return losses.join(binary_auc(scores, "score", y, ["model"]), "model", "left").select(
        "model", "auc", (2 * F.col("auc") - 1).alias("gini"), "log_loss", (2 * F.col("n") * F.col("log_loss")).alias("deviance")
    )


def compare_glm_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out comparison of a logistic GLM and a boosted classifier of the claim
    indicator: log-loss, binomial deviance (a total), AUC and Gini, one column per model."""
    metrics = binomial_metrics(holdout_scores(capped(spark, data_dir), claim_indicator("claim_count"), "binomial")).collect()
    found = {r["model"]: r for r in metrics}
    names = {"log_loss": "log_loss", "binomial_deviance": "deviance", "auc": "auc", "gini": "gini"}
    rows = [(name, *(found[m][c] if m in found else None for m in ("glm", "gbm"))) for name, c in names.items()]
    return spark.createDataFrame(rows, "metric string, glm double, gbm double")


def target_family(port: DataFrame, target: str) -> tuple[str, Column]:
    """'binomial' for a target with exactly two values, of which the greater counts as 1;
    else 'gaussian'. And the target as numbers."""
    values = sorted(r[0] for r in _app_rows(port).select(target).where(F.col(target).isNotNull()).distinct().limit(3).collect())
    if len(values) == 2:
        return "binomial", (F.col(target) == F.lit(values[1])).cast("double")
    return "gaussian", F.col(target).cast("double")


def model_any_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """A GLM and boosted trees for each target column, the family chosen from its values,
    compared on the newer policies: one row per target, with the metrics of its family."""
    port = capped(spark, data_dir).withColumn("has_claim", claim_indicator("claim_count")).persist(StorageLevel.MEMORY_AND_DISK)
    roles = {r["role"]: r["count"] for r in _app_rows(split.split_by_quantile(port, "policy_id", 0.8)).groupBy("role").count().collect()}
    metrics = {"binomial": ["auc", "gini", "log_loss", "deviance"], "gaussian": ["mse", "rmse"]}
    rows = []
    for target in ("has_claim", "claim_count", "claim_amount"):
        family, value = target_family(port, target)
        scores = holdout_scores(port, value, family)
        if family == "binomial":
            found = binomial_metrics(scores)
        else:
            mse = F.avg(F.pow(F.col("target") - F.col("score"), 2))
            found = scores.groupBy("model").agg(mse.alias("mse"), F.sqrt(mse).alias("rmse"))
        by_model = {r["model"]: r.asDict() for r in found.collect()}
        names = [m for family_metrics in metrics.values() for m in family_metrics]
        values = [by_model.get(model, {}).get(m) for model in ("glm", "gbm") for m in names]
        rows.append((target, family, roles.get("train", 0), roles.get("test", 0), *values))
    port.unpersist()
    columns = ", ".join(f"{model}_{m} double" for model in ("glm", "gbm") for m in names)
    return spark.createDataFrame(rows, f"target string, family string, n_train bigint, n_test bigint, {columns}")


# --------------------------------------------------------- scoring and jobs


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected claim counts of every capped-portfolio policy under the Poisson
    GLM, the NB GLM (alpha 0.1) and the Poisson trees."""
    port = capped(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    design = encode.learn_glm_design(port)
    rows = poisson_rows(port, design).persist(StorageLevel.MEMORY_AND_DISK)
    pois = glm.fit_glm(rows, design, "poisson", robust=False, persist=False)
    nb = glm.fit_glm(rows, design, "negbin", alpha=0.1, start=pois.coefs, robust=False, persist=False)
    rows.unpersist()
    port.unpersist()
    model, levels = portfolio_gbm(spark, data_dir)
    return expected_counts(capped(spark, data_dir), design, pois.coefs, nb.coefs, model, levels)


def expected_counts(port: DataFrame, design, pois: dict[int, float], nb: dict[int, float], model: boosting.BoostedModel, levels, *keep: str) -> DataFrame:
    """policy_id, exposure, claim_count, the three models' expected counts and the columns
    `keep` of every row. The trees are followed where the rows are, so nothing is joined."""
    columns = ["policy_id", "exposure", "claim_count", "yhat_poisson", "yhat_negbin"]
    rows = port.select(
        "policy_id",
        "exposure",
        F.col("claim_count").cast("double").alias("claim_count"),
        glm.predict_count(design, pois).alias("yhat_poisson"),
        glm.predict_count(design, nb).alias("yhat_negbin"),
        *keep,
        *boosting.encoded_columns(encode.TREE_NUMERIC, levels, model.spec.dummies),
    )
    rate = F.greatest(F.exp("f"), F.lit(1e-12))
    return boosting.raw_scores(model, rows, [*columns, *keep]).select(*columns, (rate * F.col("exposure")).alias("yhat_gbm"), *keep)


def train_frequency_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, fit the Poisson GLM (backward elimination), the NB GLM (alpha
    search) and the Poisson trees (configuration search), score every policy,
    write predictions partitioned by split and store models and design spec.
    Returns the predictions read back from storage."""
    out = out_dir or tables.work_dir(spark, "training", data_dir)
    rows = split_portfolio(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("split") == "train")
    valid = rows.filter(F.col("split") == "valid")
    design = encode.learn_glm_design(train)
    pois, active = glm.backward_elimination(poisson_rows(train, design), design)
    nb_results, chosen = alpha_search(train, valid, design, active, pois.coefs)
    alpha, _, nb = nb_results[chosen]
    search = search_results(spark, data_dir)
    best = next(r for r in search if r[3]) if any(r[3] for r in search) else search[0]
    gbm = best[4]
    levels = encode.learn_levels(train, encode.CATEGORIES)
    preds = expected_counts(rows, design, pois.coefs, nb.coefs, gbm, levels, "split")
    path = tables.sink_parquet(preds, os.path.join(out, "predictions"), partition_by=["split"])
    store_models(spark, os.path.join(out, "models"), design, active, pois, nb, alpha, gbm)
    written = spark.read.parquet(path)
    report = written.groupBy("split").agg(
        *[
            F.avg(poisson_deviance_expr(F.col("claim_count"), F.greatest(F.col(f"yhat_{m}"), F.lit(1e-12)))).alias(f"dev_{m}")
            for m in ("poisson", "negbin", "gbm")
        ]
    )
    tables.sink_parquet(report.coalesce(1), os.path.join(out, "deviance_report"))
    rows.unpersist()
    return written.select("policy_id", "exposure", "claim_count", "yhat_poisson", "yhat_negbin", "yhat_gbm", "split")


# ------------------------------------------------------------ model store


def store_models(
    spark: SparkSession,
    folder: str,
    design: encode.GlmDesign,
    active: list[int],
    pois: glm.GlmFit,
    nb: glm.GlmFit | None = None,
    alpha: float | None = None,
    gbm: boosting.BoostedModel | None = None,
    source: int | None = None,
) -> int:
    """Save a new version of the models: coefficient tables, the trees' nodes, and a
    metadata row (design spec, kept columns, alpha, tree settings, best iteration,
    validation loss, and `source`, the version of the tables they were learned from).
    It becomes current only when all of it is written. Returns its number."""
    path = versions.new_path(folder)

    def coefs(fit):
        return spark.createDataFrame(
            [(int(p), n, float(c)) for p, n, c in zip(fit.positions, fit.names, fit.coef)], "position int, term string, coef double"
        )

    tables.sink_parquet(coefs(pois).coalesce(1), os.path.join(path, "glm_poisson"))
    if nb is not None:
        tables.sink_parquet(coefs(nb).coalesce(1), os.path.join(path, "glm_negbin"))
    meta = {
        "design": design.to_json(),
        "kept_positions": [int(p) for p in active],
        "negbin_alpha": alpha,
        "source": source,
    }
    if gbm is not None:
        tables.sink_parquet(boosting.node_table(spark, gbm).coalesce(1), os.path.join(path, "gbm_nodes"))
        meta.update(
            {
                "gbm_params": asdict(gbm.params),
                "gbm_init": gbm.init,
                "gbm_best_iteration": gbm.best_iteration,
                "gbm_valid_loss": gbm.valid_loss[gbm.best_iteration] if len(gbm.valid_loss) > gbm.best_iteration else None,
                "gbm_bins": {"numeric": gbm.spec.numeric, "thresholds": gbm.spec.thresholds, "dummies": gbm.spec.dummies},
            }
        )
    tables.sink_parquet(spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1), os.path.join(path, "meta"))
    return versions.publish(spark, folder, path)


def load_models(spark: SparkSession, folder: str, version: int | None = None):
    """Reload what `store_models` saved, by default its newest version: (design, kept
    positions, Poisson coefficients, NB coefficients, alpha, tree model)."""
    folder = versions.path_of(spark, folder, version)
    meta = json.loads(spark.read.parquet(os.path.join(folder, "meta")).first()["meta"])
    design = encode.GlmDesign.from_json(meta["design"])
    pois = {r["position"]: r["coef"] for r in spark.read.parquet(os.path.join(folder, "glm_poisson")).collect()}
    nb = None
    try:
        nb = {r["position"]: r["coef"] for r in tables.read_table(spark, os.path.join(folder, "glm_negbin")).collect()}
    except FileNotFoundError:
        nb = None
    gbm = None
    if "gbm_params" in meta:
        nodes = spark.read.parquet(os.path.join(folder, "gbm_nodes")).orderBy("tree", "node").collect()
        spec = boosting.BinSpec(meta["gbm_bins"]["numeric"], meta["gbm_bins"]["thresholds"], meta["gbm_bins"]["dummies"])
        feat_index = {n: i for i, n in enumerate(spec.features)}
        trees: dict[int, boosting.Tree] = {}
        for r in nodes:
            t = trees.setdefault(r["tree"], boosting.Tree())
            j = feat_index[r["feature"]] if r["feature"] is not None else -1
            b = -1
            if j >= 0:
                b = spec.thresholds[j].index(r["threshold"]) if j < len(spec.numeric) else 0
            t.feature.append(j)
            t.bin.append(b)
            t.left.append(r["left"] if r["left"] is not None else -1)
            t.right.append(r["right"] if r["right"] is not None else -1)
            t.value.append(r["value"] if r["value"] is not None else 0.0)
            t.gain.append(r["gain"])
            t.count.append(r["count"])
            t.depth.append(0)
        for t in trees.values():
            depth = [0] * len(t.feature)
            for n in range(len(t.feature)):
                if t.feature[n] >= 0:
                    depth[t.left[n]] = depth[n] + 1
                    depth[t.right[n]] = depth[n] + 1
            t.depth = depth
        params = boosting.TreeParams(**meta["gbm_params"])
        ordered = [trees[k] for k in sorted(trees)]
        gbm = boosting.BoostedModel(spec, params, meta["gbm_init"], ordered, len(ordered))
    return design, meta["kept_positions"], pois, nb, meta["negbin_alpha"], gbm


def frequency_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[encode.GlmDesign, dict[int, float]]:
    """Design and coefficients of the stored Poisson frequency model. It is fitted and
    stored first if there is none yet that was learned from the present tables."""
    folder = folder or tables.work_dir(spark, "frequency_model", data_dir)
    source = tables.table_version(spark, data_dir, ["policies", "claims"])
    try:
        meta = spark.read.parquet(os.path.join(versions.path_of(spark, folder), "meta")).first()["meta"]
        known = json.loads(meta)["source"] == source
    except FileNotFoundError:
        known = False
    if not known:
        design, fit = fit_portfolio_poisson(spark, data_dir, robust=False)
        store_models(spark, folder, design, [c.position for c in design.columns], fit, source=source)
    design, _, coefs, *_ = load_models(spark, folder)
    return design, coefs


def reprice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly claim rate of every changed or new policy by the stored frequency model,
    beside its rate before the change. A policy that the policy file does not have has no
    old rate; deleted ones have no row."""
    design, coefs = frequency_model(spark, data_dir)
    rate = F.exp(design.linear_predictor(coefs))
    new = changed_policies(spark, data_dir).select("policy_id", rate.alias("new_rate"))
    old = uncapped(spark, data_dir).select("policy_id", rate.alias("old_rate"))
    return new.join(old, "policy_id", "left").select(
        "policy_id", "old_rate", "new_rate", (F.col("new_rate") / F.col("old_rate") - 1).alias("rate_change")
    )


def model_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit the Poisson GLM, the NB GLM (alpha 0.1) and the Poisson trees, store
    them with the design spec, reload them and check that the reloaded models
    score exactly as before; returns the reloaded Poisson coefficients."""
    folder = folder or tables.work_dir(spark, "model_store", data_dir)
    port = capped(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    design = encode.learn_glm_design(port)
    rows = poisson_rows(port, design).persist(StorageLevel.MEMORY_AND_DISK)
    pois = glm.fit_glm(rows, design, "poisson", robust=False, persist=False)
    nb = glm.fit_glm(rows, design, "negbin", alpha=0.1, start=pois.coefs, robust=False, persist=False)
    rows.unpersist()
    model, levels = portfolio_gbm(spark, data_dir)
    version = store_models(spark, folder, design, [c.position for c in design.columns], pois, nb, 0.1, model)
    design2, _, pois2, nb2, _, model2 = load_models(spark, folder, version)
    scores = ["yhat_poisson", "yhat_negbin", "yhat_gbm"]
    totals = [
        expected_counts(port, *models, levels).agg(F.count("*"), *[F.bit_xor(F.xxhash64("policy_id", c)) for c in scores]).first()
        for models in ((design, pois.coefs, nb.coefs, model), (design2, pois2, nb2, model2))
    ]
    port.unpersist()
    if totals[0] != totals[1]:
        raise AssertionError("the reloaded models score differently")
    return spark.read.parquet(os.path.join(versions.path_of(spark, folder, version), "glm_poisson")).select("position", "term", "coef")
