"""Reference SQL (DuckDB dialect) for the evaluation jobs of
`claimfreq.plans.evaluation`, over views named after the tables
(`predictions`, `policies`, `claims`). Running sums use exact decimals, as the
Spark jobs do, so threshold and bin-edge comparisons agree row for row.
"""

from claimfreq.plans.portfolio_sql import PORTFOLIO_CTES

# Long form of the scored book and the usable test rows per model.
SCORE_CTES = """
long AS (
  SELECT policy_id, split, 'poisson' AS model, exposure, claim_count, yhat_poisson AS yhat FROM predictions WHERE yhat_poisson IS NOT NULL
  UNION ALL
  SELECT policy_id, split, 'negbin', exposure, claim_count, yhat_negbin FROM predictions WHERE yhat_negbin IS NOT NULL
  UNION ALL
  SELECT policy_id, split, 'gbm', exposure, claim_count, yhat_gbm FROM predictions WHERE yhat_gbm IS NOT NULL
),
ev AS (
  SELECT *, greatest(yhat / greatest(exposure, 1e-9), 1e-12) AS rate,
         CAST(exposure AS DECIMAL(24,10)) AS de, CAST(claim_count AS DECIMAL(24,10)) AS dy
  FROM long WHERE split = 'test' AND exposure IS NOT NULL AND claim_count IS NOT NULL
),
models AS (SELECT * FROM (VALUES ('poisson', 0), ('negbin', 1), ('gbm', 2)) AS m(model, o))
"""

ASC_CTES = SCORE_CTES + """,
asc_run AS (
  SELECT *, sum(de) OVER w AS ce, sum(dy) OVER w AS cy, row_number() OVER w AS point,
         sum(de) OVER (PARTITION BY model) AS E, sum(dy) OVER (PARTITION BY model) AS Y,
         count(*) OVER (PARTITION BY model) AS n
  FROM ev WINDOW w AS (PARTITION BY model ORDER BY rate, policy_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

DESC_CTES = SCORE_CTES + """,
desc_run AS (
  SELECT *, sum(de) OVER w AS ce, sum(dy) OVER w AS cy,
         sum(de) OVER (PARTITION BY model) AS E, sum(dy) OVER (PARTITION BY model) AS Y
  FROM ev WINDOW w AS (PARTITION BY model ORDER BY rate DESC, policy_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

SELECT_SPLIT = "SELECT * FROM predictions WHERE split = 'test'"

ADD_RATES = """
SELECT *,
       CASE WHEN exposure IS NOT NULL THEN claim_count / greatest(exposure, 1e-9) END AS rate_obs,
       CASE WHEN exposure IS NOT NULL AND yhat_poisson IS NOT NULL
            THEN greatest(yhat_poisson / greatest(exposure, 1e-9), 1e-12) END AS rate_poisson,
       CASE WHEN exposure IS NOT NULL AND yhat_negbin IS NOT NULL
            THEN greatest(yhat_negbin / greatest(exposure, 1e-9), 1e-12) END AS rate_negbin,
       CASE WHEN exposure IS NOT NULL AND yhat_gbm IS NOT NULL
            THEN greatest(yhat_gbm / greatest(exposure, 1e-9), 1e-12) END AS rate_gbm
FROM predictions WHERE split = 'test'
"""

ATTACH_FEATURES = f"""
WITH {PORTFOLIO_CTES}
SELECT p.*, u.driver_age, u.vehicle_age, u.vehicle_power, u.bonus_malus, u.density,
       u.vehicle_brand, u.fuel, u.area, u.region
FROM predictions p LEFT JOIN uncapped u ON p.policy_id = u.policy_id
WHERE p.split = 'test'
"""

POISSON_DEVIANCE = f"""
WITH {SCORE_CTES},
d AS (
  SELECT model, avg(2 * (CASE WHEN claim_count > 0 THEN claim_count * ln(claim_count / greatest(yhat, 1e-12)) ELSE 0 END
                         - claim_count + greatest(yhat, 1e-12))) AS value, count(*) AS n
  FROM long WHERE split = 'test' AND claim_count IS NOT NULL GROUP BY model
)
SELECT 'poisson_deviance' AS metric, m.model, d.value, coalesce(d.n, 0) AS n FROM models m LEFT JOIN d USING (model)
"""

WEIGHTED_RATE = f"""
WITH {SCORE_CTES}
SELECT 'observed' AS model,
       CASE WHEN sum(exposure) > 0 THEN sum(claim_count) / sum(exposure) ELSE 0.0 END AS rate
FROM predictions WHERE split = 'test' AND exposure IS NOT NULL AND claim_count IS NOT NULL
UNION ALL
SELECT model, CASE WHEN sum(exposure) > 0 THEN sum(rate * exposure) / sum(exposure) ELSE 0.0 END FROM ev GROUP BY model
"""

LORENZ_CURVE = f"""
WITH {ASC_CTES}
SELECT model, CAST(0 AS BIGINT) AS point, 0.0 AS cx, 0.0 AS cy FROM models
UNION ALL
SELECT model, point, CAST(ce AS DOUBLE) / CAST(E AS DOUBLE) AS cx,
       CAST(cy AS DOUBLE) / greatest(CAST(Y AS DOUBLE), 1e-12) AS cy
FROM asc_run WHERE E <> 0
"""

GINI = f"""
WITH {ASC_CTES},
g AS (
  SELECT model, count(*) AS n,
         CASE WHEN max(E) <> 0 AND max(Y) <> 0
              THEN 1 - sum(exposure * (2 * CAST(cy AS DOUBLE) - claim_count)) / (CAST(max(E) AS DOUBLE) * CAST(max(Y) AS DOUBLE))
         END AS gini
  FROM asc_run GROUP BY model
)
SELECT m.model, coalesce(g.n, 0) AS n, g.gini FROM models m LEFT JOIN g USING (model)
"""


def _capture(shares: tuple[float, ...]) -> str:
    grid = ", ".join(f"({p!r})" for p in shares)
    return f"""
WITH {DESC_CTES},
shares AS (SELECT CAST(share AS DOUBLE) AS share FROM (VALUES {grid}) AS s(share)),
tot AS (SELECT model, max(E) AS E, max(Y) AS Y FROM desc_run GROUP BY model),
cap AS (
  SELECT r.model, s.share,
         sum(CASE WHEN r.ce <= r.E * CAST(s.share AS DECIMAL(10,4)) THEN r.de END) AS pe,
         sum(CASE WHEN r.ce <= r.E * CAST(s.share AS DECIMAL(10,4)) THEN r.dy END) AS py
  FROM desc_run r CROSS JOIN shares s GROUP BY r.model, s.share
),
full_grid AS (SELECT m.model, s.share FROM models m CROSS JOIN shares s)
SELECT f.model, f.share, CAST(coalesce(c.pe, 0) AS DOUBLE) AS pe, CAST(coalesce(c.py, 0) AS DOUBLE) AS py,
       CAST(t.E AS DOUBLE) AS E, CAST(t.Y AS DOUBLE) AS Y
FROM full_grid f LEFT JOIN cap c ON f.model = c.model AND f.share = c.share LEFT JOIN tot t ON f.model = t.model
"""


GAINS_TABLE = f"""
WITH c AS ({_capture((0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0))})
SELECT model, share AS threshold_expo_share,
       CASE WHEN E > 0 THEN pe / E ELSE 0.0 END AS expo_share,
       CASE WHEN E > 0 THEN py / greatest(Y, 1e-12) ELSE 0.0 END AS claim_share
FROM c
"""

TOPK_CAPTURE = f"""
WITH c AS ({_capture((0.05, 0.1, 0.2, 0.3, 0.5))})
SELECT model, share AS k_expo,
       CASE WHEN E > 0 THEN pe ELSE 0.0 END AS expo,
       CASE WHEN E > 0 THEN py ELSE 0.0 END AS claims,
       CASE WHEN E > 0 THEN py / greatest(Y, 1e-12) ELSE 0.0 END AS claim_share
FROM c
"""


def _equal_exposure(n_bins: int) -> str:
    cases = " + ".join(f"CASE WHEN E * {i} <= ce * {n_bins} THEN 1 ELSE 0 END" for i in range(1, n_bins))
    return f"""
WITH {ASC_CTES},
binned AS (SELECT *, CAST({cases} AS INTEGER) AS bin FROM asc_run WHERE E > 0)
SELECT model, bin, CAST(sum(de) AS DOUBLE) AS exposure, CAST(sum(dy) AS DOUBLE) AS claims,
       sum(rate * exposure) AS pred_claims, count(*) AS n, CAST(max(E) AS DOUBLE) AS E
FROM binned GROUP BY model, bin
"""


DECILE_CALIBRATION = f"""
WITH b AS ({_equal_exposure(10)})
SELECT model, bin, exposure, claims / greatest(exposure, 1e-12) AS observed_rate,
       CASE WHEN exposure <> 0 THEN pred_claims / exposure END AS pred_rate, n,
       abs(claims / greatest(exposure, 1e-12) - CASE WHEN exposure <> 0 THEN pred_claims / exposure END) AS abs_err
FROM b
"""

CALIBRATION_SPECTRUM = f"""
WITH b AS ({_equal_exposure(20)})
SELECT model, bin, exposure, exposure / greatest(E, 1e-12) AS exposure_share,
       claims / greatest(exposure, 1e-12) AS observed_rate,
       CASE WHEN exposure <> 0 THEN pred_claims / exposure END AS pred_rate, n
FROM b
"""

EXTREME_BINS = f"""
WITH s AS ({CALIBRATION_SPECTRUM}),
lo AS (SELECT model, min(bin) AS bin FROM s GROUP BY model),
hi AS (SELECT model, max(bin) AS bin FROM s GROUP BY model)
SELECT s.model, 'lowest' AS tag, s.bin, s.exposure, s.exposure_share, s.observed_rate, s.pred_rate, s.n
FROM s JOIN lo ON s.model = lo.model AND s.bin = lo.bin
UNION ALL
SELECT s.model, 'highest', s.bin, s.exposure, s.exposure_share, s.observed_rate, s.pred_rate, s.n
FROM s JOIN hi ON s.model = hi.model AND s.bin = hi.bin
"""

POPULATION_LORENZ = f"""
WITH {SCORE_CTES},
r AS (
  SELECT model, row_number() OVER w AS point, count(*) OVER (PARTITION BY model) AS n,
         sum(CAST(claim_count AS DECIMAL(24,10))) OVER w AS cy,
         sum(CAST(claim_count AS DECIMAL(24,10))) OVER (PARTITION BY model) AS Y
  FROM long WHERE split = 'test' AND claim_count IS NOT NULL
  WINDOW w AS (PARTITION BY model ORDER BY yhat DESC, policy_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model, point, CAST(point AS DOUBLE) / n AS x,
       CASE WHEN Y <> 0 THEN CAST(cy AS DOUBLE) / CAST(Y AS DOUBLE) ELSE CAST(cy AS DOUBLE) END AS y
FROM r
"""

ROC_AUC = f"""
WITH {SCORE_CTES},
s AS (
  SELECT model, rate, sum(CASE WHEN claim_count > 0 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN claim_count > 0 THEN 0 ELSE 1 END) AS neg
  FROM ev GROUP BY model, rate
),
c AS (
  SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY rate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS below
  FROM s
),
a AS (
  SELECT model, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
         sum(CAST(pos AS DOUBLE) * (CAST(below AS DOUBLE) + 0.5 * neg)) AS u
  FROM c GROUP BY model
)
SELECT m.model, coalesce(a.n_pos, 0) AS n_pos, coalesce(a.n_neg, 0) AS n_neg,
       CASE WHEN a.n_pos > 0 AND a.n_neg > 0 THEN a.u / (CAST(a.n_pos AS DOUBLE) * a.n_neg) END AS auc,
       2 * CASE WHEN a.n_pos > 0 AND a.n_neg > 0 THEN a.u / (CAST(a.n_pos AS DOUBLE) * a.n_neg) END - 1 AS gini_auc
FROM models m LEFT JOIN a USING (model)
"""

LOG_LOSS = f"""
WITH {SCORE_CTES},
l AS (
  SELECT model, count(*) AS n,
         avg(-((CASE WHEN claim_count > 0 THEN 1 ELSE 0 END) * ln(least(greatest(rate, 1e-15), 1 - 1e-15))
               + (1 - CASE WHEN claim_count > 0 THEN 1 ELSE 0 END) * ln(1 - least(greatest(rate, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM ev GROUP BY model
)
SELECT m.model, coalesce(l.n, 0) AS n, l.log_loss, 2 * l.n * l.log_loss AS deviance FROM models m LEFT JOIN l USING (model)
"""

REGRESSION_ERROR = f"""
WITH {SCORE_CTES},
r AS (
  SELECT model, count(*) AS n, avg((claim_count - yhat) * (claim_count - yhat)) AS mse
  FROM long WHERE split = 'test' AND claim_count IS NOT NULL GROUP BY model
)
SELECT m.model, coalesce(r.n, 0) AS n, r.mse, sqrt(r.mse) AS rmse FROM models m LEFT JOIN r USING (model)
"""

UNION_LABELLED = f"WITH {SCORE_CTES} SELECT policy_id, split, model, exposure, claim_count, yhat FROM long"

HOLDOUT_ROWS = """
SELECT * FROM predictions
WHERE policy_id NOT IN (SELECT policy_id FROM predictions WHERE split = 'train')
"""

SPLIT_BY_LABEL = """
SELECT policy_id, split, CASE WHEN split = 'train' THEN 'train' ELSE 'test' END AS role FROM predictions
"""

ONE_WAY_CATEGORICAL = f"""
WITH {PORTFOLIO_CTES},
rows AS (
  SELECT p.*, u.region,
         greatest(p.yhat_poisson / greatest(p.exposure, 1e-9), 1e-12) AS rate_poisson,
         greatest(p.yhat_negbin / greatest(p.exposure, 1e-9), 1e-12) AS rate_negbin,
         greatest(p.yhat_gbm / greatest(p.exposure, 1e-9), 1e-12) AS rate_gbm
  FROM predictions p LEFT JOIN uncapped u ON p.policy_id = u.policy_id
  WHERE p.split = 'test' AND p.exposure IS NOT NULL AND p.claim_count IS NOT NULL
    AND p.yhat_poisson IS NOT NULL AND p.yhat_negbin IS NOT NULL AND p.yhat_gbm IS NOT NULL
),
counts AS (SELECT region, count(*) AS n FROM rows GROUP BY region),
top AS (SELECT region FROM counts ORDER BY n DESC, region ASC NULLS LAST LIMIT 15),
tagged AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM top t WHERE t.region IS NOT DISTINCT FROM r.region)
                   THEN r.region ELSE '__OTHER__' END AS level
  FROM rows r
)
SELECT level AS region, sum(exposure) AS exposure,
       sum(claim_count) / greatest(sum(exposure), 1e-12) AS observed_rate,
       CASE WHEN sum(exposure) <> 0 THEN sum(rate_poisson * exposure) / sum(exposure) END AS pred_poi,
       CASE WHEN sum(exposure) <> 0 THEN sum(rate_negbin * exposure) / sum(exposure) END AS pred_neb,
       CASE WHEN sum(exposure) <> 0 THEN sum(rate_gbm * exposure) / sum(exposure) END AS pred_gbm,
       count(*) AS n
FROM tagged GROUP BY level ORDER BY exposure DESC
"""

PAIRED_CALIBRATION = """
WITH rows AS (
  SELECT * FROM predictions
  WHERE split = 'test' AND claim_count IS NOT NULL AND yhat_poisson IS NOT NULL AND yhat_gbm IS NOT NULL
),
q AS (SELECT list_sort(list_distinct(quantile_cont(yhat_poisson, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM rows),
binned AS (
  SELECT r.*,
         CASE WHEN r.yhat_poisson < e[1] OR r.yhat_poisson > e[len(e)] THEN NULL
              ELSE greatest(len(list_filter(e, lambda x: x < r.yhat_poisson)) - 1, 0) END AS bin
  FROM rows r, q
)
SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(claim_count) AS mean_target,
       avg(yhat_poisson) AS mean_glm, avg(yhat_gbm) AS mean_gbm
FROM binned WHERE bin IS NOT NULL GROUP BY bin ORDER BY bin
"""

ONE_WAY_NUMERIC = f"""
WITH {PORTFOLIO_CTES},
rows AS (
  SELECT p.*, u.driver_age,
         greatest(p.yhat_poisson / greatest(p.exposure, 1e-9), 1e-12) AS rate_poisson,
         greatest(p.yhat_negbin / greatest(p.exposure, 1e-9), 1e-12) AS rate_negbin,
         greatest(p.yhat_gbm / greatest(p.exposure, 1e-9), 1e-12) AS rate_gbm
  FROM predictions p LEFT JOIN uncapped u ON p.policy_id = u.policy_id
  WHERE p.split = 'test' AND p.exposure IS NOT NULL AND p.claim_count IS NOT NULL
    AND p.yhat_poisson IS NOT NULL AND p.yhat_negbin IS NOT NULL AND p.yhat_gbm IS NOT NULL
    AND u.driver_age IS NOT NULL
),
q AS (SELECT list_sort(list_distinct(quantile_cont(driver_age, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM rows),
b AS (
  SELECT r.*, CASE WHEN r.driver_age < q.e[1] OR r.driver_age > q.e[len(q.e)] THEN NULL
                   ELSE greatest(len(list_filter(q.e, lambda x: x < r.driver_age)) - 1, 0) END AS bin
  FROM rows r, q
)
SELECT CAST(bin AS INTEGER) AS bin, sum(exposure) AS exposure,
       sum(claim_count) / greatest(sum(exposure), 1e-12) AS observed_rate,
       CASE WHEN sum(exposure) <> 0 THEN sum(rate_poisson * exposure) / sum(exposure) END AS pred_poi,
       CASE WHEN sum(exposure) <> 0 THEN sum(rate_negbin * exposure) / sum(exposure) END AS pred_neb,
       CASE WHEN sum(exposure) <> 0 THEN sum(rate_gbm * exposure) / sum(exposure) END AS pred_gbm,
       count(*) AS n, min(driver_age) AS driver_age_min, max(driver_age) AS driver_age_max
FROM b WHERE bin IS NOT NULL GROUP BY bin ORDER BY driver_age_min
"""

RATE_DENSITY = f"""
WITH {SCORE_CTES},
cut AS (SELECT model, quantile_cont(rate, 0.99) AS c FROM ev GROUP BY model),
kept AS (SELECT ev.model, ev.rate FROM ev JOIN cut ON ev.model = cut.model WHERE ev.rate <= cut.c),
s AS (
  SELECT model,
         CASE WHEN min(rate) = max(rate) THEN min(rate) - 0.5 ELSE min(rate) END AS lo,
         CASE WHEN min(rate) = max(rate) THEN max(rate) + 0.5 ELSE max(rate) END AS hi,
         count(*) AS k
  FROM kept GROUP BY model
),
idx AS (
  SELECT k.model, k.rate AS v, s.lo, s.hi,
         least(greatest(CAST(floor((k.rate - s.lo) * 60.0 / (s.hi - s.lo)) AS INTEGER), 0), 59) AS i
  FROM kept k JOIN s ON k.model = s.model
),
fixed AS (
  SELECT model, CASE WHEN v < lo + i * ((hi - lo) / 60.0) THEN i - 1
                     WHEN i <> 59 AND v >= lo + (i + 1) * ((hi - lo) / 60.0) THEN i + 1
                     ELSE i END AS bin
  FROM idx
),
counted AS (SELECT model, bin, count(*) AS n FROM fixed GROUP BY model, bin),
grid AS (SELECT s.*, CAST(g.range AS INTEGER) AS bin FROM s CROSS JOIN range(0, 60) g)
SELECT g.model, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 60.0) AS lo,
       CASE WHEN g.bin = 59 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 60.0) END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count,
       coalesce(c.n, 0) / (g.k * ((CASE WHEN g.bin = 59 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 60.0) END)
                                  - (g.lo + g.bin * ((g.hi - g.lo) / 60.0)))) AS density
FROM grid g LEFT JOIN counted c ON g.model = c.model AND g.bin = c.bin
"""

SPLIT_SUMMARY = """
WITH base AS (
  SELECT * FROM predictions WHERE split IS NOT NULL AND exposure IS NOT NULL AND claim_count IS NOT NULL
),
head AS (
  SELECT split, count(*) AS n, sum(exposure) AS exposure_sum,
         CASE WHEN sum(exposure) > 0 THEN sum(claim_count) / sum(exposure) ELSE 0.0 END AS observed_rate
  FROM base GROUP BY split
),
long AS (
  SELECT split, policy_id, exposure, claim_count, 'poisson' AS model, yhat_poisson AS yhat FROM base WHERE yhat_poisson IS NOT NULL
  UNION ALL SELECT split, policy_id, exposure, claim_count, 'negbin', yhat_negbin FROM base WHERE yhat_negbin IS NOT NULL
  UNION ALL SELECT split, policy_id, exposure, claim_count, 'gbm', yhat_gbm FROM base WHERE yhat_gbm IS NOT NULL
),
r AS (SELECT *, greatest(yhat / greatest(exposure, 1e-9), 1e-12) AS rate FROM long),
run AS (
  SELECT *, sum(CAST(claim_count AS DECIMAL(24,10))) OVER (PARTITION BY split, model ORDER BY rate, policy_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cy
  FROM r
),
m AS (
  SELECT split, model,
         CASE WHEN sum(exposure) > 0 THEN sum(rate * exposure) / sum(exposure) ELSE 0.0 END AS pred_rate,
         avg(2 * (CASE WHEN claim_count > 0 THEN claim_count * ln(claim_count / greatest(yhat, 1e-12)) ELSE 0 END
                  - claim_count + greatest(yhat, 1e-12))) AS poisson_dev,
         CASE WHEN sum(CAST(exposure AS DECIMAL(24,10))) <> 0 AND sum(CAST(claim_count AS DECIMAL(24,10))) <> 0
              THEN 1 - sum(exposure * (2 * CAST(cy AS DOUBLE) - claim_count))
                       / (CAST(sum(CAST(exposure AS DECIMAL(24,10))) AS DOUBLE) * CAST(sum(CAST(claim_count AS DECIMAL(24,10))) AS DOUBLE))
         END AS gini
  FROM run GROUP BY split, model
)
SELECT h.split, h.n, h.exposure_sum, h.observed_rate,
       p.pred_rate AS pred_rate_poisson, nb.pred_rate AS pred_rate_negbin, g.pred_rate AS pred_rate_gbm,
       p.poisson_dev AS poisson_dev_poisson, nb.poisson_dev AS poisson_dev_negbin, g.poisson_dev AS poisson_dev_gbm,
       p.gini AS gini_poisson, nb.gini AS gini_negbin, g.gini AS gini_gbm
FROM head h
LEFT JOIN m p ON p.split = h.split AND p.model = 'poisson'
LEFT JOIN m nb ON nb.split = h.split AND nb.model = 'negbin'
LEFT JOIN m g ON g.split = h.split AND g.model = 'gbm'
"""

COMPARE_MODELS = f"""
WITH pd AS ({POISSON_DEVIANCE}), gi AS ({GINI}), ll AS ({LOG_LOSS}), re AS ({REGRESSION_ERROR}), wr AS ({WEIGHTED_RATE}),
long AS (
  SELECT 0 AS o, 'poisson_deviance' AS metric, model, value FROM pd
  UNION ALL SELECT 1, 'gini', model, gini FROM gi
  UNION ALL SELECT 2, 'log_loss', model, log_loss FROM ll
  UNION ALL SELECT 3, 'binomial_deviance', model, deviance FROM ll
  UNION ALL SELECT 4, 'mse', model, mse FROM re
  UNION ALL SELECT 5, 'pred_rate', model, rate FROM wr WHERE model <> 'observed'
)
SELECT metric,
       CAST(max(CASE WHEN model = 'poisson' THEN value END) AS DOUBLE) AS poisson,
       CAST(max(CASE WHEN model = 'negbin' THEN value END) AS DOUBLE) AS negbin,
       CAST(max(CASE WHEN model = 'gbm' THEN value END) AS DOUBLE) AS gbm
FROM long GROUP BY metric, o ORDER BY o
"""
