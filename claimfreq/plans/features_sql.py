"""Reference SQL (DuckDB dialect) for the feature and split jobs of
`claimfreq.plans.features`, over views named after the tables."""

from claimfreq.plans.portfolio_sql import PORTFOLIO_CTES

_DECILES = "[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]"


def _edges(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature,
       CASE WHEN len(list_distinct(q)) >= 3 THEN list_sort(list_distinct(q))
            ELSE list_sort(list_distinct([mn, (mn + mx) / 2, mx])) END AS edges
FROM (SELECT quantile_cont({feature}, {_DECILES}) AS q, min({feature}) AS mn, max({feature}) AS mx
      FROM capped WHERE {feature} IS NOT NULL)
"""


QUANTILE_EDGES = f"""
WITH {PORTFOLIO_CTES}
{" UNION ALL ".join(_edges(f) for f in ["driver_age", "vehicle_age", "vehicle_power", "density"])}
"""

# right-closed bins (e_i, e_(i+1)], the first holding e_0; outside or missing -> NULL
_RIGHT_CLOSED = """
CASE WHEN {v} IS NULL OR {v} < e[1] OR {v} > e[len(e)] THEN NULL
     ELSE greatest(len(list_filter(e, lambda x: x < {v})) - 1, 0) END
"""

ASSIGN_BINS = f"""
WITH {PORTFOLIO_CTES},
q AS (SELECT edges AS e FROM ({_edges("driver_age")})),
b AS (
  SELECT c.policy_id, c.driver_age, CAST({_RIGHT_CLOSED.format(v="c.driver_age")} AS INTEGER) AS bin, q.e
  FROM capped c, q
)
SELECT policy_id, driver_age, bin,
       CASE WHEN bin IS NOT NULL THEN e[bin + 1] END AS lo,
       CASE WHEN bin IS NOT NULL THEN e[bin + 2] END AS hi
FROM b
"""

EQUAL_WIDTH_BINS = f"""
WITH {PORTFOLIO_CTES},
s AS (SELECT min(bonus_malus) AS mn, max(bonus_malus) AS mx,
             least(10, count(DISTINCT bonus_malus)) AS k FROM capped),
g AS (
  SELECT CASE WHEN mn = mx THEN [mn]
              ELSE list_append(list_transform(range(0, k), lambda i: mn + (i * (mx - mn)) / k), mx) END AS e
  FROM s
),
b AS (
  SELECT c.policy_id, c.bonus_malus, CAST({_RIGHT_CLOSED.format(v="c.bonus_malus")} AS INTEGER) AS bin, g.e
  FROM capped c, g
)
SELECT policy_id, bonus_malus, bin,
       CASE WHEN bin IS NOT NULL THEN e[bin + 1] END AS lo,
       CASE WHEN bin IS NOT NULL THEN e[least(bin + 2, len(e))] END AS hi
FROM b
"""

ONE_HOT = f"""
WITH {PORTFOLIO_CTES},
long AS (
  SELECT policy_id, 'vehicle_brand' AS feature, vehicle_brand AS level FROM capped
  UNION ALL SELECT policy_id, 'fuel', fuel FROM capped
  UNION ALL SELECT policy_id, 'area', area FROM capped
  UNION ALL SELECT policy_id, 'region', region FROM capped
),
base AS (SELECT feature, min(level COLLATE "C") AS baseline FROM long WHERE level IS NOT NULL GROUP BY feature)
SELECT l.policy_id, l.feature, l.level, l.feature || '_' || l.level AS dummy
FROM long l JOIN base b ON l.feature = b.feature
WHERE l.level IS NOT NULL AND l.level <> b.baseline
"""

TREE_DESIGN = f"""
WITH {PORTFOLIO_CTES},
long AS (
  SELECT policy_id, 'vehicle_brand' AS feature, vehicle_brand AS level FROM capped
  UNION ALL SELECT policy_id, 'fuel', fuel FROM capped
  UNION ALL SELECT policy_id, 'area', area FROM capped
  UNION ALL SELECT policy_id, 'region', region FROM capped
),
base AS (SELECT feature, min(level COLLATE "C") AS baseline FROM long WHERE level IS NOT NULL GROUP BY feature),
d AS (
  SELECT l.policy_id, list_sort(list(l.feature || '_' || l.level)) AS dummies
  FROM long l JOIN base b ON l.feature = b.feature
  WHERE l.level IS NOT NULL AND l.level <> b.baseline GROUP BY l.policy_id
)
SELECT c.policy_id, CAST(c.claim_count AS DOUBLE) AS y, c.exposure AS e,
       coalesce(c.driver_age, 0.0) AS driver_age, coalesce(c.vehicle_age, 0.0) AS vehicle_age,
       coalesce(c.vehicle_power, 0.0) AS vehicle_power, coalesce(c.bonus_malus, 0.0) AS bonus_malus,
       coalesce(c.density, 0.0) AS density, coalesce(d.dummies, []) AS dummies
FROM capped c LEFT JOIN d ON c.policy_id = d.policy_id
"""

SPLIT_BY_QUANTILE = f"""
WITH {PORTFOLIO_CTES},
q AS (SELECT quantile_cont(CAST(policy_id AS DOUBLE), 0.8) AS c FROM capped)
SELECT policy_id, CASE WHEN CAST(policy_id AS DOUBLE) <= c THEN 'train' ELSE 'test' END AS role FROM capped, q
"""
