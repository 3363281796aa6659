"""Reference SQL (DuckDB dialect) for the portfolio, profiling and edit jobs of
`claimfreq.plans.portfolio`, over views named after the tables (`policies`,
`claims`, `policy_changes`). Tests run these against the same files and
compare them with the Spark jobs.
"""

# Canonical portfolio: one row per distinct policy, claim totals attached,
# renamed and coerced (UNCAPPED), then capped (CAPPED).
PORTFOLIO_CTES = """
pol AS (SELECT DISTINCT ON (IDpol) * FROM policies ORDER BY IDpol),
tot AS (
  SELECT IDpol, coalesce(sum(CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END), 0.0) AS claim_amount
  FROM claims GROUP BY IDpol
),
uncapped AS (
  SELECT p.IDpol AS policy_id,
         CAST(trunc(coalesce(CAST(p.ClaimNb AS DOUBLE), 0.0)) AS BIGINT) AS claim_count,
         coalesce(CASE WHEN isnan(p.Exposure) THEN NULL ELSE p.Exposure END, 0.0) AS exposure,
         coalesce(t.claim_amount, 0.0) AS claim_amount,
         CAST(p.DrivAge AS DOUBLE) AS driver_age,
         CAST(p.VehAge AS DOUBLE) AS vehicle_age,
         CAST(p.VehPower AS DOUBLE) AS vehicle_power,
         p.Region AS region,
         p.Area AS area,
         CAST(p.Density AS DOUBLE) AS density,
         p.VehBrand AS vehicle_brand,
         p.VehGas AS fuel,
         CAST(p.BonusMalus AS DOUBLE) AS bonus_malus
  FROM pol p LEFT JOIN tot t ON p.IDpol = t.IDpol
),
capped AS (
  SELECT policy_id,
         CAST(least(greatest(claim_count, 0), 4) AS BIGINT) AS claim_count,
         least(greatest(exposure, 0.000001), 1.0) AS exposure,
         claim_amount, driver_age, vehicle_age, vehicle_power, region, area, density, vehicle_brand, fuel, bonus_malus
  FROM uncapped
  WHERE least(greatest(exposure, 0.000001), 1.0) >= 0.02
)
"""

CLAIMS_PER_POLICY = """
SELECT IDpol, coalesce(sum(CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END), 0.0) AS claim_amount
FROM claims GROUP BY IDpol
"""

CAPPED_PORTFOLIO = f"WITH {PORTFOLIO_CTES} SELECT * FROM capped"

PORTFOLIO_TOTALS = f"""
WITH {PORTFOLIO_CTES}
SELECT 'uncapped' AS stage, count(*) AS policies, coalesce(sum(exposure), 0.0) AS exposure_sum,
       CAST(coalesce(sum(claim_count), 0) AS BIGINT) AS claims_total,
       coalesce(avg(CASE WHEN claim_amount > 0 THEN claim_amount END), 0.0) AS mean_paid_amount
FROM uncapped
UNION ALL
SELECT 'capped', count(*), coalesce(sum(exposure), 0.0), CAST(coalesce(sum(claim_count), 0) AS BIGINT),
       coalesce(avg(CASE WHEN claim_amount > 0 THEN claim_amount END), 0.0)
FROM capped
"""

OUTLIER_ROWS = f"WITH {PORTFOLIO_CTES} SELECT * FROM uncapped WHERE exposure < 0.02 OR claim_count > 4"

TABLE_OVERVIEW = """
WITH n AS (SELECT count(*) AS row_count FROM policies),
cols AS (
  SELECT * FROM (VALUES
    (1, 'IDpol', 'bigint', 'key'), (2, 'ClaimNb', 'bigint', 'target'), (3, 'Exposure', 'double', 'exposure'),
    (4, 'Area', 'string', 'categorical'), (5, 'VehPower', 'bigint', 'numeric'), (6, 'VehAge', 'bigint', 'numeric'),
    (7, 'DrivAge', 'bigint', 'numeric'), (8, 'BonusMalus', 'bigint', 'numeric'), (9, 'VehBrand', 'string', 'categorical'),
    (10, 'VehGas', 'string', 'categorical'), (11, 'Density', 'bigint', 'numeric'), (12, 'Region', 'string', 'categorical')
  ) AS t(position, column_name, data_type, role)
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, role, row_count, CAST(12 AS INTEGER) AS column_count
FROM cols, n
"""

MISSING_RATES = """
WITH m AS (
  SELECT avg(CASE WHEN IDpol IS NULL THEN 1.0 ELSE 0.0 END) AS IDpol,
         avg(CASE WHEN ClaimNb IS NULL THEN 1.0 ELSE 0.0 END) AS ClaimNb,
         avg(CASE WHEN Exposure IS NULL OR isnan(Exposure) THEN 1.0 ELSE 0.0 END) AS Exposure,
         avg(CASE WHEN Area IS NULL THEN 1.0 ELSE 0.0 END) AS Area,
         avg(CASE WHEN VehPower IS NULL THEN 1.0 ELSE 0.0 END) AS VehPower,
         avg(CASE WHEN VehAge IS NULL THEN 1.0 ELSE 0.0 END) AS VehAge,
         avg(CASE WHEN DrivAge IS NULL THEN 1.0 ELSE 0.0 END) AS DrivAge,
         avg(CASE WHEN BonusMalus IS NULL THEN 1.0 ELSE 0.0 END) AS BonusMalus,
         avg(CASE WHEN VehBrand IS NULL THEN 1.0 ELSE 0.0 END) AS VehBrand,
         avg(CASE WHEN VehGas IS NULL THEN 1.0 ELSE 0.0 END) AS VehGas,
         avg(CASE WHEN Density IS NULL THEN 1.0 ELSE 0.0 END) AS Density,
         avg(CASE WHEN Region IS NULL THEN 1.0 ELSE 0.0 END) AS Region
  FROM policies
),
u AS (UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE missing_rate)
SELECT CAST(row_number() OVER (ORDER BY missing_rate DESC, column_name) AS INTEGER) AS rank, column_name, missing_rate
FROM u ORDER BY rank LIMIT 20
"""

ROLE_STATS = """
SELECT * FROM (
  SELECT 'exposure_sum' AS stat, 'Exposure' AS column_name,
         CAST(sum(CASE WHEN isnan(Exposure) THEN NULL ELSE Exposure END) AS DOUBLE) AS value FROM policies
  UNION ALL
  SELECT 'claims_sum', 'ClaimNb', CAST(sum(ClaimNb) AS DOUBLE) FROM policies
  UNION ALL
  SELECT 'claims_rate', 'ClaimNb', CAST(sum(ClaimNb) AS DOUBLE) / greatest(count(*), 1) FROM policies
)
"""

_NUMERIC_POLICY_COLUMNS = ["IDpol", "ClaimNb", "Exposure", "VehPower", "VehAge", "DrivAge", "BonusMalus", "Density"]


def _long_policy_values() -> str:
    parts = []
    for i, c in enumerate(_NUMERIC_POLICY_COLUMNS):
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT {i} AS o, '{c}' AS column_name, CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS v FROM policies"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_TABLE = f"""
WITH long AS ({_long_policy_values()})
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name, o ORDER BY o
"""

NUMERIC_PROFILE = """
WITH v AS (SELECT CAST(Density AS DOUBLE) AS v FROM policies WHERE Density IS NOT NULL)
SELECT 'Density' AS column_name, min(v) AS min, max(v) AS max, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95
FROM v
"""

CATEGORICAL_PROFILE = """
WITH c AS (SELECT Region AS value, count(*) AS n FROM policies GROUP BY Region),
d AS (SELECT count(*) AS n_distinct FROM c)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n, n_distinct
FROM c, d WHERE value IS NOT NULL ORDER BY rank LIMIT 5
"""


def _equal_width_histogram(value: str, weight: str | None, bins: int) -> str:
    w = weight or "1.0"
    wfilter = f" AND {weight} IS NOT NULL AND NOT isnan({weight})" if weight else ""
    return f"""
WITH rows AS (
  SELECT CAST({value} AS DOUBLE) AS v, CAST({w} AS DOUBLE) AS w FROM policies
  WHERE {value} IS NOT NULL{wfilter}
),
s AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
         count(*) AS total_count, sum(w) AS total_weight
  FROM rows
),
idx AS (
  SELECT v, w, least(greatest(CAST(floor((v - lo) * {bins}.0 / (hi - lo)) AS INTEGER), 0), {bins - 1}) AS i, lo, hi
  FROM rows, s
),
fixed AS (
  SELECT v, w,
         CASE WHEN v < lo + i * ((hi - lo) / {bins}.0) THEN i - 1
              WHEN i <> {bins - 1} AND v >= lo + (i + 1) * ((hi - lo) / {bins}.0) THEN i + 1
              ELSE i END AS bin
  FROM idx
),
counted AS (SELECT bin, count(*) AS n, sum(w) AS weight_sum FROM fixed GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, {bins}))
SELECT g.bin,
       s.lo + g.bin * ((s.hi - s.lo) / {bins}.0) AS lo,
       CASE WHEN g.bin = {bins - 1} THEN s.hi ELSE s.lo + (g.bin + 1) * ((s.hi - s.lo) / {bins}.0) END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.weight_sum, 0.0) AS weight_sum,
       s.total_count, s.total_weight
FROM grid g CROSS JOIN s LEFT JOIN counted c ON c.bin = g.bin
"""


HISTOGRAM = f"""
WITH h AS ({_equal_width_histogram("DrivAge", None, 20)})
SELECT bin, lo, hi, (lo + hi) / 2 AS bin_center, n, CAST(n AS DOUBLE) / total_count AS share FROM h ORDER BY bin
"""

WEIGHTED_HISTOGRAM = f"""
WITH h AS ({_equal_width_histogram("DrivAge", "Exposure", 20)})
SELECT bin, lo, hi, (lo + hi) / 2 AS bin_center, weight_sum,
       CASE WHEN total_weight <> 0 THEN weight_sum / total_weight END AS share
FROM h ORDER BY bin
"""

CATEGORY_EXPOSURE = """
SELECT Region AS region, count(*) AS n,
       coalesce(sum(CASE WHEN isnan(Exposure) THEN NULL ELSE Exposure END), 0.0) AS exposure_sum
FROM policies WHERE Region IS NOT NULL GROUP BY Region
"""

TARGET_BY_LEVEL = f"""
WITH {PORTFOLIO_CTES}
SELECT region, count(*) AS n, sum(exposure) AS exposure_sum,
       CASE WHEN sum(exposure) > 0
            THEN sum(CASE WHEN claim_count > 0 THEN 1 ELSE 0 END * exposure) / sum(exposure)
            ELSE avg(CASE WHEN claim_count > 0 THEN 1.0 ELSE 0.0 END) END AS avg_target
FROM capped WHERE region IS NOT NULL GROUP BY region
"""

TARGET_CORRELATION = f"""
WITH {PORTFOLIO_CTES},
r AS (SELECT bonus_malus AS x, CASE WHEN claim_count > 0 THEN 1.0 ELSE 0.0 END AS y FROM capped
      WHERE bonus_malus IS NOT NULL)
SELECT 'bonus_malus' AS variable, 'has_claim' AS target, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM r
"""

CAST_COLUMN = """
SELECT IDpol, ClaimNb, Exposure, Area, CAST(VehPower AS VARCHAR) AS VehPower, VehAge,
       CAST(DrivAge AS DOUBLE) AS DrivAge, BonusMalus, VehBrand, VehGas, Density, Region
FROM policies
"""

ADD_CONSTANT = "SELECT *, CAST(-3.0 AS DOUBLE) AS adjustment FROM policies"

APPLY_POLICY_CHANGES = """
WITH pol AS (SELECT DISTINCT ON (IDpol) * FROM policies ORDER BY IDpol),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY IDpol ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM policy_changes
  ) WHERE rn = 1
)
SELECT p.* FROM pol p WHERE p.IDpol NOT IN (SELECT IDpol FROM latest)
UNION ALL
SELECT IDpol, ClaimNb, Exposure, Area, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Density, Region
FROM latest WHERE op <> 'delete'
"""

CORRELATION_COLUMNS = [
    "policy_id",
    "claim_count",
    "exposure",
    "claim_amount",
    "driver_age",
    "vehicle_age",
    "vehicle_power",
    "density",
    "bonus_malus",
]


def _correlation_matrix() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            xa = f"CAST({a} AS DOUBLE)"
            xb = f"CAST({b} AS DOUBLE)"
            r = "1.0" if a == b else f"corr({xa}, {xb})"
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN regr_count({xa}, {xb}) >= 2 AND regr_sxx({xa}, {xb}) > 0 "
                f"AND regr_syy({xa}, {xb}) > 0 THEN {r} END AS r FROM capped"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX = f"WITH {PORTFOLIO_CTES} {_correlation_matrix()}"

CLAIM_TOTALS = """
SELECT IDpol, coalesce(sum(CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END), 0.0) AS claim_amount,
       count(*) AS n_lines, max(booked_at) AS last_booked_at
FROM claims GROUP BY IDpol
"""


def _feature_summary() -> str:
    numeric = ["driver_age", "vehicle_age", "vehicle_power", "bonus_malus", "density"]
    categorical = ["vehicle_brand", "fuel", "area", "region"]
    parts = []
    for i, c in enumerate(numeric):
        parts.append(
            f"SELECT {i} AS o, '{c}' AS feature, 'numeric' AS kind, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate, "
            f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, avg({c}) AS mean, quantile_cont({c}, 0.75) AS p75, "
            f"max({c}) AS max, count(DISTINCT {c}) AS n_unique, CAST(NULL AS VARCHAR[]) AS top_values FROM capped"
        )
    for j, c in enumerate(categorical):
        parts.append(
            f"SELECT {len(numeric) + j}, '{c}', 'categorical', "
            f"(SELECT avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FROM capped), NULL, NULL, NULL, NULL, NULL, "
            f"(SELECT count(DISTINCT {c}) FROM capped), "
            f"(SELECT list(v ORDER BY n DESC, v ASC NULLS LAST)[1:3] FROM (SELECT {c} AS v, count(*) AS n FROM capped GROUP BY {c}))"
        )
    return "\nUNION ALL\n".join(parts)


FEATURE_SUMMARY = f"""
WITH {PORTFOLIO_CTES},
s AS ({_feature_summary()})
SELECT feature, kind, missing_rate, CAST(min AS DOUBLE) AS min, CAST(p25 AS DOUBLE) AS p25, CAST(mean AS DOUBLE) AS mean,
       CAST(p75 AS DOUBLE) AS p75, CAST(max AS DOUBLE) AS max, CAST(n_unique AS BIGINT) AS n_unique, top_values
FROM s ORDER BY o
"""

TARGET_BY_BIN = f"""
WITH {PORTFOLIO_CTES},
q AS (
  SELECT list_sort(list_distinct(quantile_cont(driver_age, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e
  FROM capped WHERE driver_age IS NOT NULL
),
b AS (
  SELECT c.*, q.e,
         CASE WHEN c.driver_age < q.e[1] OR c.driver_age > q.e[len(q.e)] THEN NULL
              ELSE greatest(len(list_filter(q.e, lambda x: x < c.driver_age)) - 1, 0) END AS bin
  FROM capped c, q WHERE c.driver_age IS NOT NULL
)
SELECT CAST(bin AS INTEGER) AS bin, any_value(e[bin + 1]) AS lo, any_value(e[least(bin + 2, len(e))]) AS hi,
       count(*) AS n, sum(exposure) AS exposure_sum,
       CASE WHEN sum(exposure) > 0
            THEN sum(CASE WHEN claim_count > 0 THEN 1 ELSE 0 END * exposure) / sum(exposure)
            ELSE avg(CASE WHEN claim_count > 0 THEN 1.0 ELSE 0.0 END) END AS avg_target
FROM b WHERE bin IS NOT NULL GROUP BY bin ORDER BY bin
"""


ATTACH_CLAIMS = """
WITH pol AS (SELECT DISTINCT ON (IDpol) * FROM policies ORDER BY IDpol),
tot AS (
  SELECT IDpol, coalesce(sum(CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END), 0.0) AS claim_amount
  FROM claims GROUP BY IDpol
)
SELECT p.*, coalesce(t.claim_amount, 0.0) AS claim_amount FROM pol p LEFT JOIN tot t ON p.IDpol = t.IDpol
"""

CANONICAL_COLUMNS = f"""
WITH a AS ({ATTACH_CLAIMS})
SELECT IDpol AS policy_id, ClaimNb AS claim_count, Exposure AS exposure, claim_amount, DrivAge AS driver_age,
       VehAge AS vehicle_age, VehPower AS vehicle_power, Region AS region, Area AS area, Density AS density,
       VehBrand AS vehicle_brand, VehGas AS fuel, BonusMalus AS bonus_malus
FROM a
"""

UNCAPPED_PORTFOLIO = f"WITH {PORTFOLIO_CTES} SELECT * FROM uncapped"

MODELLING_ROWS = f"""
WITH {PORTFOLIO_CTES}
SELECT *, CAST(CASE WHEN claim_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_claim FROM capped WHERE exposure > 0
"""

PREVIEW_ROWS = "SELECT * FROM policies ORDER BY IDpol LIMIT 10"

TOP_ROWS = f"WITH c AS ({CATEGORY_EXPOSURE}) SELECT * FROM c ORDER BY exposure_sum DESC, region LIMIT 25"

MODELLING_INPUT = f"WITH {PORTFOLIO_CTES} SELECT * FROM capped WHERE exposure > 0"
