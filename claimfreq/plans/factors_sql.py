"""Reference SQL (DuckDB dialect) for the jobs that show every rating factor in one
table, over views named after the tables."""

from claimfreq.operators.prepare import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from claimfreq.plans.portfolio_sql import PORTFOLIO_CTES


def _quantiles(feature: str, table: str, steps: int) -> str:
    probs = ", ".join(str(i / steps) for i in range(steps + 1))
    return f"(SELECT list_sort(list_distinct(quantile_cont({feature}, [{probs}]))) FROM {table} WHERE {feature} IS NOT NULL)"


# right-closed bins (e_i, e_(i+1)], the first holding e_0; missing -> NULL
_BIN = "CASE WHEN x IS NOT NULL THEN CAST(greatest(len(list_filter(e, lambda b: b < x)) - 1, 0) AS INTEGER) END"


def _long(table: str, columns: str, steps: int) -> str:
    """feature, level, x, edges e and `columns` of every row and factor."""
    text = [f"SELECT '{f}' AS feature, {f} AS level, CAST(NULL AS DOUBLE) AS x, CAST(NULL AS DOUBLE[]) AS e, {columns} FROM {table}" for f in CATEGORICAL_FEATURES]
    numbers = [f"SELECT '{f}', NULL, {f}, {_quantiles(f, table, steps)}, {columns} FROM {table}" for f in NUMERIC_FEATURES]
    return " UNION ALL ".join(text + numbers)


SEVERITY_BY_LEVEL = f"""
WITH {PORTFOLIO_CTES},
long AS ({_long("capped", "claim_amount", 10)}),
placed AS (
  SELECT feature, level, {_BIN} AS bin, e, claim_amount FROM (
    SELECT * REPLACE (CASE WHEN len(e) < 3 THEN list_sort(list_distinct([e[1], (e[1] + e[-1]) / 2, e[-1]])) ELSE e END AS e) FROM long
  )
)
SELECT feature, level, bin, CASE WHEN bin IS NOT NULL THEN any_value(e)[bin + 1] END AS lo, CASE WHEN bin IS NOT NULL THEN any_value(e)[bin + 2] END AS hi,
       count(*) AS policies, count(*) FILTER (claim_amount > 0) AS paid_policies,
       coalesce(sum(claim_amount) FILTER (claim_amount > 0), 0.0) AS paid_amount,
       coalesce(avg(claim_amount) FILTER (claim_amount > 0), 0.0) AS mean_paid_amount
FROM placed GROUP BY feature, level, bin
"""

RISK_BY_VARIABLE = f"""
WITH {PORTFOLIO_CTES},
long AS ({_long("capped", "exposure, CAST(claim_count > 0 AS INTEGER) AS y", 5)}),
kinds AS (SELECT feature, count(DISTINCT x) > 10 AS binned FROM long GROUP BY feature),
placed AS (
  SELECT feature, binned, level, CASE WHEN binned THEN {_BIN} END AS bin, CASE WHEN NOT binned THEN x END AS v, e, exposure, y
  FROM long JOIN kinds USING (feature) WHERE level IS NOT NULL OR x IS NOT NULL
)
SELECT feature AS variable, CAST(row_number() OVER (PARTITION BY feature ORDER BY bin, v, level) - 1 AS INTEGER) AS position,
       CASE WHEN any_value(binned) THEN 'bin' ELSE 'level' END AS kind, level,
       CASE WHEN bin IS NOT NULL THEN any_value(e)[bin + 1] ELSE v END AS lo, CASE WHEN bin IS NOT NULL THEN any_value(e)[bin + 2] ELSE v END AS hi,
       count(*) AS n, sum(exposure) AS exposure_sum, sum(y * exposure) / sum(exposure) AS avg_target
FROM placed GROUP BY feature, level, bin, v
"""

ONE_WAY_TABLES = f"""
WITH {PORTFOLIO_CTES},
scored AS (
  SELECT p.exposure, p.claim_count, u.* EXCLUDE (policy_id, exposure, claim_count),
         greatest(p.yhat_poisson / greatest(p.exposure, 1e-9), 1e-12) * p.exposure AS poi,
         greatest(p.yhat_negbin / greatest(p.exposure, 1e-9), 1e-12) * p.exposure AS neb,
         greatest(p.yhat_gbm / greatest(p.exposure, 1e-9), 1e-12) * p.exposure AS gbm
  FROM predictions p LEFT JOIN uncapped u ON p.policy_id = u.policy_id
  WHERE p.split = 'test' AND p.exposure IS NOT NULL AND p.claim_count IS NOT NULL
    AND p.yhat_poisson IS NOT NULL AND p.yhat_negbin IS NOT NULL AND p.yhat_gbm IS NOT NULL
),
long AS ({_long("scored", "exposure, claim_count, poi, neb, gbm", 10)}),
ranks AS (
  SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level ASC NULLS LAST) AS place
  FROM long WHERE feature IN ({", ".join(f"'{f}'" for f in CATEGORICAL_FEATURES)}) GROUP BY feature, level
),
placed AS (
  SELECT l.feature, CASE WHEN place > 15 THEN '__OTHER__' ELSE l.level END AS level, {_BIN} AS bin, l.* EXCLUDE (feature, level)
  FROM long l LEFT JOIN ranks r ON r.feature = l.feature AND r.level IS NOT DISTINCT FROM l.level
  WHERE place IS NOT NULL OR x IS NOT NULL
)
SELECT feature, level, bin, sum(exposure) AS exposure, sum(claim_count) / greatest(sum(exposure), 1e-12) AS observed_rate,
       CASE WHEN sum(exposure) <> 0 THEN sum(poi) / sum(exposure) END AS pred_poi,
       CASE WHEN sum(exposure) <> 0 THEN sum(neb) / sum(exposure) END AS pred_neb,
       CASE WHEN sum(exposure) <> 0 THEN sum(gbm) / sum(exposure) END AS pred_gbm,
       count(*) AS n, min(x) AS value_min, max(x) AS value_max
FROM placed GROUP BY feature, level, bin
"""
