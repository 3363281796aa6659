"""Every job that has reference SQL returns the same rows as that SQL, on the
regular test tables and on the small tables with nulls, copies and repeated keys."""

from __future__ import annotations

import pytest

from claimfreq.plans import evaluation, evaluation_sql, factors_sql, features, features_sql, monitoring, monitoring_sql, portfolio, portfolio_sql
from claimfreq.streaming import claim_totals, changes
from helpers import assert_same, duck_for

CASES = [
    ("prepare_portfolio", portfolio.prepare_portfolio, portfolio_sql.CAPPED_PORTFOLIO),
    ("claims_per_policy", portfolio.claims_per_policy, portfolio_sql.CLAIMS_PER_POLICY),
    ("portfolio_totals", portfolio.portfolio_totals, portfolio_sql.PORTFOLIO_TOTALS),
    ("outlier_rows", portfolio.outlier_rows, portfolio_sql.OUTLIER_ROWS),
    ("attach_claims", portfolio.attach_claims, portfolio_sql.ATTACH_CLAIMS),
    ("canonical_columns", portfolio.canonical_columns, portfolio_sql.CANONICAL_COLUMNS),
    ("coerce_numeric", portfolio.coerce_numeric, portfolio_sql.UNCAPPED_PORTFOLIO),
    ("cap_portfolio", portfolio.cap_portfolio, portfolio_sql.CAPPED_PORTFOLIO),
    ("modelling_rows", portfolio.modelling_rows, portfolio_sql.MODELLING_ROWS),
    ("preview_rows", portfolio.preview_rows, portfolio_sql.PREVIEW_ROWS),
    ("top_rows", portfolio.top_rows, portfolio_sql.TOP_ROWS),
    ("table_overview", portfolio.table_overview, portfolio_sql.TABLE_OVERVIEW),
    ("missing_rates", portfolio.missing_rates, portfolio_sql.MISSING_RATES),
    ("role_stats", portfolio.role_stats, portfolio_sql.ROLE_STATS),
    ("describe_table", portfolio.describe_table, portfolio_sql.DESCRIBE_TABLE),
    ("numeric_profile", portfolio.numeric_profile, portfolio_sql.NUMERIC_PROFILE),
    ("categorical_profile", portfolio.categorical_profile, portfolio_sql.CATEGORICAL_PROFILE),
    ("histogram", portfolio.histogram, portfolio_sql.HISTOGRAM),
    ("weighted_histogram", portfolio.weighted_histogram, portfolio_sql.WEIGHTED_HISTOGRAM),
    ("category_exposure", portfolio.category_exposure, portfolio_sql.CATEGORY_EXPOSURE),
    ("target_by_level", portfolio.target_by_level, portfolio_sql.TARGET_BY_LEVEL),
    ("target_correlation", portfolio.target_correlation, portfolio_sql.TARGET_CORRELATION),
    ("correlation_matrix", portfolio.correlation_matrix, portfolio_sql.CORRELATION_MATRIX),
    ("feature_summary", portfolio.feature_summary, portfolio_sql.FEATURE_SUMMARY),
    ("target_by_bin", portfolio.target_by_bin, portfolio_sql.TARGET_BY_BIN),
    ("cast_column", portfolio.cast_column, portfolio_sql.CAST_COLUMN),
    ("add_constant", portfolio.add_constant, portfolio_sql.ADD_CONSTANT),
    ("apply_policy_changes", portfolio.apply_policy_changes, portfolio_sql.APPLY_POLICY_CHANGES),
    ("stream_policy_changes", changes.stream_policy_changes, portfolio_sql.APPLY_POLICY_CHANGES),
    ("stream_claim_totals", claim_totals.stream_claim_totals, portfolio_sql.CLAIM_TOTALS),
    ("quantile_edges", features.quantile_edges, features_sql.QUANTILE_EDGES),
    ("assign_bins", features.assign_bins, features_sql.ASSIGN_BINS),
    ("equal_width_bins", features.equal_width_bins, features_sql.EQUAL_WIDTH_BINS),
    ("one_hot", features.one_hot, features_sql.ONE_HOT),
    ("tree_design", features.tree_design, features_sql.TREE_DESIGN),
    ("split_by_quantile", features.split_by_quantile, features_sql.SPLIT_BY_QUANTILE),
    ("select_split", evaluation.select_split, evaluation_sql.SELECT_SPLIT),
    ("add_rates", evaluation.add_rates, evaluation_sql.ADD_RATES),
    ("attach_features", evaluation.attach_features, evaluation_sql.ATTACH_FEATURES),
    ("poisson_deviance", evaluation.poisson_deviance, evaluation_sql.POISSON_DEVIANCE),
    ("weighted_rate", evaluation.weighted_rate, evaluation_sql.WEIGHTED_RATE),
    ("lorenz_curve", evaluation.lorenz_curve, evaluation_sql.LORENZ_CURVE),
    ("gini", evaluation.gini, evaluation_sql.GINI),
    ("gains_table", evaluation.gains_table, evaluation_sql.GAINS_TABLE),
    ("topk_capture", evaluation.topk_capture, evaluation_sql.TOPK_CAPTURE),
    ("decile_calibration", evaluation.decile_calibration, evaluation_sql.DECILE_CALIBRATION),
    ("calibration_spectrum", evaluation.calibration_spectrum, evaluation_sql.CALIBRATION_SPECTRUM),
    ("extreme_bins", evaluation.extreme_bins, evaluation_sql.EXTREME_BINS),
    ("population_lorenz", evaluation.population_lorenz, evaluation_sql.POPULATION_LORENZ),
    ("roc_auc", evaluation.roc_auc, evaluation_sql.ROC_AUC),
    ("log_loss", evaluation.log_loss, evaluation_sql.LOG_LOSS),
    ("regression_error", evaluation.regression_error, evaluation_sql.REGRESSION_ERROR),
    ("union_labelled", evaluation.union_labelled, evaluation_sql.UNION_LABELLED),
    ("one_way_categorical", evaluation.one_way_categorical, evaluation_sql.ONE_WAY_CATEGORICAL),
    ("paired_calibration", evaluation.paired_calibration, evaluation_sql.PAIRED_CALIBRATION),
    ("one_way_numeric", evaluation.one_way_numeric, evaluation_sql.ONE_WAY_NUMERIC),
    ("rate_density", evaluation.rate_density, evaluation_sql.RATE_DENSITY),
    ("split_summary", evaluation.split_summary, evaluation_sql.SPLIT_SUMMARY),
    ("compare_models", evaluation.compare_models, evaluation_sql.COMPARE_MODELS),
    ("split_by_label", evaluation.split_by_label, evaluation_sql.SPLIT_BY_LABEL),
    ("holdout_rows", evaluation.holdout_rows, evaluation_sql.HOLDOUT_ROWS),
    ("one_way_tables", evaluation.one_way_tables, factors_sql.ONE_WAY_TABLES),
    ("severity_by_level", portfolio.severity_by_level, factors_sql.SEVERITY_BY_LEVEL),
    ("risk_by_variable", portfolio.risk_by_variable, factors_sql.RISK_BY_VARIABLE),
    ("validate_policies", monitoring.validate_policies, monitoring_sql.VALIDATE_POLICIES),
    ("feature_drift", monitoring.feature_drift, monitoring_sql.FEATURE_DRIFT),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    result = job(spark, data_dir)
    assert_same(result, duck_for(data_dir).sql(sql), rtol=1e-9, atol=1e-9)
