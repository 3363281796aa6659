"""Reference SQL (DuckDB dialect) for the jobs of `claimfreq.plans.monitoring`, over
views named after the tables."""

from claimfreq.operators.prepare import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from claimfreq.plans.portfolio_sql import PORTFOLIO_CTES

_RANGES = {
    "ClaimNb": "BETWEEN 0 AND 4",
    "Exposure": "BETWEEN 0.02 AND 1",
    "VehPower": "BETWEEN 4 AND 15",
    "VehAge": ">= 0",
    "DrivAge": "BETWEEN 18 AND 99",
    "BonusMalus": ">= 50",
    "Density": ">= 0",
}
_PATTERNS = {"Area": "[A-F]", "VehGas": "Diesel|Regular", "VehBrand": "BR(0[1-9]|1[0-2])", "Region": "RG(0[1-9]|1[0-9]|2[0-6])"}


def _problem(column: str, fine: str, problem: str) -> str:
    missing = f"{column} IS NULL" + (f" OR isnan({column})" if column == "Exposure" else "")
    return f"""
SELECT IDpol, '{column}' AS "column", CASE WHEN {missing} THEN 'missing' ELSE '{problem}' END AS problem
FROM pol WHERE {missing} OR NOT ({fine})"""


VALIDATE_POLICIES = f"""
WITH pol AS (SELECT DISTINCT ON (IDpol) * FROM policies ORDER BY IDpol)
{" UNION ALL ".join(
    [_problem(c, f"{c} {bounds}", "range") for c, bounds in _RANGES.items()]
    + [_problem(c, f"regexp_full_match({c}, '{pattern}')", "unknown") for c, pattern in _PATTERNS.items()]
)}
"""

_EDGES = """
SELECT '{f}' AS feature, min({f}) AS mn, max({f}) AS mx,
       list_sort(list_distinct(quantile_cont({f}, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS q
FROM capped WHERE {f} IS NOT NULL"""

_VALUES = "SELECT '{side}' AS side, '{f}' AS feature, {number} AS x, {text} AS t FROM {table}"


def _values(side: str, table: str) -> list[str]:
    numbers = [_VALUES.format(side=side, table=table, f=f, number=f"CAST({f} AS DOUBLE)", text="NULL") for f in NUMERIC_FEATURES]
    return numbers + [_VALUES.format(side=side, table=table, f=f, number="NULL", text=f) for f in CATEGORICAL_FEATURES]


FEATURE_DRIFT = f"""
WITH {PORTFOLIO_CTES},
latest AS (SELECT DISTINCT ON (IDpol) * FROM policy_changes ORDER BY IDpol, changed_at DESC, change_id DESC),
new AS (
  SELECT DrivAge AS driver_age, VehAge AS vehicle_age, VehPower AS vehicle_power, BonusMalus AS bonus_malus, Density AS density,
         VehBrand AS vehicle_brand, VehGas AS fuel, Area AS area, Region AS region
  FROM latest WHERE op <> 'delete'
),
edges AS (
  SELECT feature, mn, mx, CASE WHEN len(q) >= 3 THEN q ELSE list_sort(list_distinct([mn, (mn + mx) / 2, mx])) END AS e
  FROM ({" UNION ALL ".join(_EDGES.format(f=f) for f in NUMERIC_FEATURES)})
),
vals AS ({" UNION ALL ".join(_values("base", "capped") + _values("new", "new"))}),
placed AS (
  SELECT side, v.feature,
         CASE WHEN x IS NOT NULL
              THEN CAST(least(greatest(len(list_filter(e, lambda b: b < x)), 1), greatest(len(e) - 1, 1)) AS VARCHAR) ELSE t END AS g,
         coalesce(x < mn OR x > mx, false) AS outside
  FROM vals v LEFT JOIN edges USING (feature)
),
counts AS (
  SELECT feature, g, CAST(count(*) FILTER (side = 'base') AS DOUBLE) AS b, CAST(count(*) FILTER (side = 'new') AS DOUBLE) AS n,
         count(*) FILTER (outside) AS o
  FROM placed GROUP BY feature, g
),
shares AS (
  SELECT *, sum(b) OVER (PARTITION BY feature) AS nb, sum(n) OVER (PARTITION BY feature) AS nn FROM counts
)
SELECT feature,
       sum(CASE WHEN g IS NULL THEN b ELSE 0 END) / any_value(nb) AS missing_base,
       sum(CASE WHEN g IS NULL THEN n ELSE 0 END) / any_value(nn) AS missing_new,
       sum(CASE WHEN feature IN ({", ".join(f"'{f}'" for f in CATEGORICAL_FEATURES)}) AND g IS NOT NULL AND b = 0 THEN n ELSE o END)
         / any_value(nn) AS unseen_new,
       sum((greatest(n / nn, 1e-4) - greatest(b / nb, 1e-4)) * ln(greatest(n / nn, 1e-4) / greatest(b / nb, 1e-4))) AS psi
FROM shares GROUP BY feature
"""
