"""Generalised linear models fitted as distributed Spark jobs.

Iteratively reweighted least squares (Nelder and Wedderburn 1972): each pass
reduces the rows to the p x p matrix X'WX, the vector X'Wz and a few scalars.
Executors compute per-partition partials with NumPy over Arrow batches
(`mapInArrow`), emit them as sparse (k, v) rows, and Spark sums them with a
map-side-combined aggregation; the Spark driver only solves the small system.
Rows never leave the executors.

Families: Poisson, NB2 (fixed alpha) and Gamma with log link, an offset and
frequency weights, binomial with logit link and Gaussian with identity link and
frequency weights. Robust (HC0 sandwich, White 1980) errors are available for
every family.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import claimfreq
from claimfreq.functions.columns import two_sided_p
from claimfreq.operators.encode import GlmDesign

# The kernel below uses a class of this module. Shipped by value, it also runs on executors
# without the package.
cloudpickle.register_pickle_by_value(claimfreq)

ETA_BOUND = 30.0
_Z975 = 1.959964


@dataclass
class GlmFit:
    """A fitted GLM: coefficients by design position and the fit's statistics."""

    family: str
    alpha: float | None
    positions: list[int]
    names: list[str]
    coef: np.ndarray
    bread: np.ndarray  # inverse of X'WX at the solution
    meat: np.ndarray | None  # sum (y - mu)^2 x x' (HC0), when requested
    n: int
    sum_w: float
    deviance: float
    loglik: float
    pearson: float
    rss: float
    iterations: int
    converged: bool
    identified: np.ndarray = field(default=None)

    @property
    def coefs(self) -> dict[int, float]:
        return {p: float(c) for p, c in zip(self.positions, self.coef)}

    def std_err_model(self) -> np.ndarray:
        d = np.diag(self.bread).copy()
        if self.family == "gaussian":
            d = d * self.scale
        return np.sqrt(np.where(d >= 0, d, np.nan))

    def std_err_hc0(self) -> np.ndarray:
        if self.meat is None:
            raise ValueError("fit without robust errors")
        cov = self.bread @ self.meat @ self.bread
        d = np.diag(cov)
        return np.sqrt(np.where(d >= 0, d, np.nan))

    @property
    def scale(self) -> float:
        if self.family == "gaussian":
            p = len(self.positions)
            return self.rss / (self.sum_w - p) if self.sum_w > p else float("nan")
        return 1.0


def design_rows(df: DataFrame, design: GlmDesign, y: Column, offset: Column | None, weight: Column | None) -> DataFrame:
    """Encode rows for fitting: y, offset, frequency weight, linear values and
    the positions of active dummies. Shuffle-free projection."""
    return df.select(
        y.cast("double").alias("y"),
        (offset if offset is not None else F.lit(0.0)).cast("double").alias("off"),
        (weight if weight is not None else F.lit(1.0)).cast("double").alias("w"),
        design.linear_values().alias("lin"),
        design.active_positions().alias("idx"),
    )


class SparseRows:
    """Design matrix of a batch: the intercept and linear terms as numbers, and for each row
    the columns of its few active dummies. Sums over rows touch only these, so their cost
    doesn't grow with the square of the number of columns."""

    def __init__(self, n: int, lin, idx, posmap: np.ndarray, lin_cols: np.ndarray, p: int):
        self.p = p
        used = np.flatnonzero(lin_cols >= 0)
        self.dense_cols = np.concatenate(([0], lin_cols[used])).astype(np.int64)
        self.dense = np.ones((len(self.dense_cols), n))
        if len(used):
            self.dense[1:] = lin.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, -1).T[used]
        counts = np.diff(idx.offsets.to_numpy())
        flat = posmap[idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64)]
        place = np.arange(flat.size) - np.repeat(np.cumsum(counts) - counts, counts)
        self.dummies = np.full((int(counts.max(initial=0)), n), p)  # column p takes what isn't in the design
        self.dummies[place, np.repeat(np.arange(n), counts)] = np.where(flat >= 0, flat, p)

    def times(self, beta: np.ndarray) -> np.ndarray:
        """X @ beta"""
        out, padded = beta[self.dense_cols] @ self.dense, np.append(beta, 0.0)
        for cols in self.dummies:
            out += padded[cols]
        return out

    def sums(self, v: np.ndarray) -> np.ndarray:
        """X.T @ v"""
        out = np.zeros(self.p + 1)
        for cols in self.dummies:
            out += np.bincount(cols, v, self.p + 1)
        out[self.dense_cols] += self.dense @ v
        return out[: self.p]

    def products(self, w: np.ndarray) -> np.ndarray:
        """X.T @ diag(w) @ X"""
        p, size = self.p, self.p + 1
        upper = np.zeros(size * size)
        for i, cols in enumerate(self.dummies):
            for others in self.dummies[i + 1 :]:
                upper += np.bincount(cols * size + others, w, size * size)
        upper = upper.reshape(size, size)[:p, :p]
        out = upper + upper.T
        for cols in self.dummies:
            out[np.diag_indices(p)] += np.bincount(cols, w, size)[:p]
        for col, values in zip(self.dense_cols, self.dense, strict=True):
            crossed = self.sums(w * values)
            out[col], out[:, col] = crossed, crossed
        return out


def _kernel(beta: np.ndarray, posmap: np.ndarray, lin_cols: np.ndarray, family: str, alpha: float, robust: bool):
    """Per-partition IRLS partials as a mapInArrow function."""
    import pyarrow as pa

    p = beta.shape[0]
    n_scalar = 8
    size = p * p + p + n_scalar + (p * p if robust else 0)

    def lgamma1(y):
        yi = np.rint(y)
        if np.all(yi == y) and (y.size == 0 or y.max() < 1e6):
            table = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, int(y.max() if y.size else 0) + 1)))])
            return table[yi.astype(np.int64)]
        return np.array([math.lgamma(v + 1.0) for v in y])

    def run(batches):
        acc = np.zeros(size)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(float)
            off = batch.column("off").to_numpy(zero_copy_only=False).astype(float)
            w = batch.column("w").to_numpy(zero_copy_only=False).astype(float)
            X = SparseRows(n, batch.column("lin"), batch.column("idx"), posmap, lin_cols, p)
            eta = X.times(beta) + off
            if family in ("poisson", "negbin"):
                eta = np.clip(eta, -ETA_BOUND, ETA_BOUND)
                mu = np.exp(eta)
                a = alpha if family == "negbin" else 0.0
                wirls = w * mu / (1.0 + a * mu)
                z = eta - off + (y - mu) / mu
                ylogy = np.where(y > 0, y * np.log(np.where(y > 0, y, 1.0) / mu), 0.0)
                if family == "negbin" and a > 0:
                    dev = 2.0 * (ylogy - (y + 1.0 / a) * np.log((1.0 + a * y) / (1.0 + a * mu)))
                else:
                    dev = 2.0 * (ylogy - (y - mu))
                ll = y * np.log(mu) - mu - lgamma1(y)
                pear = (y - mu) ** 2 / mu
            elif family == "binomial":
                eta = np.clip(eta, -ETA_BOUND, ETA_BOUND)
                mu = 1.0 / (1.0 + np.exp(-eta))
                mu = np.clip(mu, 1e-12, 1 - 1e-12)
                v = mu * (1.0 - mu)
                wirls = w * v
                z = eta - off + (y - mu) / v
                ll = y * np.log(mu) + (1.0 - y) * np.log(1.0 - mu)
                dev = -2.0 * ll
                pear = (y - mu) ** 2 / v
            elif family == "gamma":
                eta = np.clip(eta, -ETA_BOUND, ETA_BOUND)
                mu = np.exp(eta)
                wirls = w
                z = eta - off + (y - mu) / mu
                dev = 2.0 * ((y - mu) / mu - np.log(y / mu))
                ll = -y / mu - np.log(mu)  # of the exponential distribution, dispersion 1
                pear = ((y - mu) / mu) ** 2
            else:  # gaussian, identity link
                mu = eta
                wirls = w
                z = y - off
                dev = (y - mu) ** 2
                ll = -0.5 * dev
                pear = dev
            acc[: p * p] += X.products(wirls).ravel()
            acc[p * p : p * p + p] += X.sums(wirls * z)
            s = p * p + p
            acc[s + 0] += n
            acc[s + 1] += np.sum(w)
            acc[s + 2] += np.sum(w * dev)
            acc[s + 3] += np.sum(w * ll)
            acc[s + 4] += np.sum(w * pear)
            acc[s + 5] += np.sum(w * (y - mu) ** 2)
            acc[s + 6] += np.sum(w * mu)
            acc[s + 7] += np.sum(w * y)
            if robust:
                r2 = w * (y - mu) ** 2
                if family == "gaussian":
                    r2 = (w * (y - mu)) ** 2
                acc[s + n_scalar :] += X.products(r2).ravel()
        from pyspark import TaskContext

        nz = np.nonzero(acc)[0]
        pid = np.full(nz.size, TaskContext.get().partitionId(), dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(pid), pa.array(nz.astype(np.int32)), pa.array(acc[nz])], names=["pid", "k", "v"])

    return run, size


def _pinv(A: np.ndarray) -> np.ndarray:
    """Pseudo-inverse of a symmetric information matrix after scaling it to a
    unit diagonal, so that columns on very different scales (a linear term next
    to 0/1 dummies) do not decide which directions count as singular. Columns
    that are never active (zero diagonal) get zero rows and columns."""
    d = np.sqrt(np.clip(np.diag(A), 0.0, None))
    live = d > 0
    out = np.zeros_like(A)
    if not live.any():
        return out
    Al = A[np.ix_(live, live)] / np.outer(d[live], d[live])
    inv = np.linalg.pinv(Al, rcond=1e-10, hermitian=True)
    out[np.ix_(live, live)] = inv / np.outer(d[live], d[live])
    return out


# Partials are summed in partition order, so a refit on the same input reproduces its
# coefficients bit for bit. Up to this many entries (partitions x matrix size) the Spark
# driver sums them, which saves an exchange; beyond it only the sums are sent there.
DIRECT_REDUCE_ENTRIES = 100_000


def _pass(rows: DataFrame, beta, posmap, lin_cols, family, alpha, robust, n_parts: int):
    p = beta.shape[0]
    func, size = _kernel(beta, posmap, lin_cols, family, alpha, robust)
    parts = rows.mapInArrow(func, "pid int, k int, v double")
    acc = np.zeros(size)
    if n_parts * size <= DIRECT_REDUCE_ENTRIES:
        got = parts.toArrow()
        pid = got.column("pid").to_numpy()
        k = got.column("k").to_numpy()
        v = got.column("v").to_numpy()
        order = np.lexsort((pid, k))
        np.add.at(acc, k[order], v[order])
    else:
        in_order = F.array_sort(F.collect_list(F.struct("pid", "v")))
        got = parts.groupBy("k").agg(F.aggregate(in_order, F.lit(0.0), lambda total, part: total + part["v"]).alias("v")).toArrow()
        acc[got.column("k").to_numpy()] = got.column("v").to_numpy()
    A = acc[: p * p].reshape(p, p)
    b = acc[p * p : p * p + p]
    s = acc[p * p + p : p * p + p + 8]
    M = acc[p * p + p + 8 :].reshape(p, p) if robust else None
    return A, b, s, M


def fit_glm(
    rows: DataFrame,
    design: GlmDesign,
    family: str = "poisson",
    alpha: float | None = None,
    active: list[int] | None = None,
    start: dict[int, float] | None = None,
    robust: bool = True,
    max_iter: int = 100,
    tol: float = 1e-8,
    persist: bool = True,
) -> GlmFit:
    """Fit a GLM by IRLS on encoded `rows` (see `design_rows`).

    `active` restricts the design to these positions (0, the intercept, is
    always included); `start` warm-starts from earlier coefficients. Collinear
    or empty columns are handled by a pseudo-inverse; the linear predictor of
    log-link families is bounded so that a level without claims cannot
    overflow. Returns coefficients at the converged pass together with the
    information matrix and HC0 meat evaluated at the same coefficients.
    """
    positions = [0] + sorted(p for p in (active if active is not None else [c.position for c in design.columns]) if p != 0)
    p = len(positions)
    max_pos = max([c.position for c in design.columns] + [0])
    posmap = np.full(max_pos + 1, -1, dtype=np.int64)
    for j, pos in enumerate(positions):
        posmap[pos] = j
    lin_positions = [next(c.position for c in design.columns if c.kind == "linear" and c.feature == f) for f in design.linear]
    lin_cols = np.array([posmap[pos] for pos in lin_positions], dtype=np.int64)

    cached = rows.persist(StorageLevel.MEMORY_AND_DISK) if persist else rows
    n_parts = cached.rdd.getNumPartitions()
    try:
        beta = np.zeros(p)
        if start:
            for j, pos in enumerate(positions):
                beta[j] = start.get(pos, 0.0)
        elif family in ("poisson", "negbin", "gamma"):
            tot = cached.agg(F.sum(F.col("w") * F.col("y")), F.sum(F.col("w") * F.exp("off"))).first()
            ysum, esum = float(tot[0] or 0.0), float(tot[1] or 0.0)
            beta[0] = math.log(max(ysum, 1e-10) / esum) if esum > 0 else 0.0
        elif family == "binomial":
            tot = cached.agg(F.sum(F.col("w") * F.col("y")), F.sum("w")).first()
            m = float(tot[0] or 0.0) / float(tot[1] or 1.0)
            m = min(max(m, 1e-6), 1 - 1e-6)
            beta[0] = math.log(m / (1 - m))
        a = float(alpha or 0.0)
        prev_dev = None
        prev_beta = None
        converged = False
        halvings = 0
        it = 0
        while True:
            it += 1
            A, b, s, M = _pass(cached, beta, posmap, lin_cols, family, a, robust, n_parts)
            dev = s[2]
            if (
                prev_dev is not None
                and family != "gaussian"
                and dev > prev_dev + 1e-9 * (abs(prev_dev) + 1.0)
                and halvings < 12
                and it < max_iter
            ):
                # the full Newton step overshot: go back half way and re-evaluate
                beta = 0.5 * (beta + prev_beta)
                halvings += 1
                continue
            halvings = 0
            if family == "gaussian" and it >= 2:
                converged = True
            elif prev_dev is not None and abs(dev - prev_dev) / (abs(dev) + 0.1) < tol:
                converged = True
            if converged or it >= max_iter:
                if not converged:
                    warnings.warn(f"the {family} fit still changed after {it} passes", stacklevel=2)
                bread = _pinv(A)
                ident = np.diag(A) > 0
                return GlmFit(
                    family=family,
                    alpha=alpha,
                    positions=positions,
                    names=[design.names[pos] if pos < len(design.names) else str(pos) for pos in positions],
                    coef=beta.copy(),
                    bread=bread,
                    meat=M,
                    n=int(round(s[0])),
                    sum_w=float(s[1]),
                    deviance=float(dev),
                    loglik=float(s[3]),
                    pearson=float(s[4]),
                    rss=float(s[5]),
                    iterations=it,
                    converged=converged,
                    identified=ident,
                )
            prev_dev, prev_beta = dev, beta
            beta = _pinv(A) @ b
    finally:
        if persist:
            cached.unpersist()


def backward_elimination(
    rows: DataFrame,
    design: GlmDesign,
    protected: tuple[str, ...] = ("bonus_malus",),
    p_thresh: float = 0.05,
    max_drops: int = 20,
) -> tuple[GlmFit, list[int]]:
    """Refit, dropping the one column with the largest HC0 p-value (ties: the
    later position) while it exceeds `p_thresh`; the intercept and names with
    a protected prefix stay. At most `max_drops` drops; the encoded rows are
    cached once for all refits and each refit is warm-started."""
    active = [c.position for c in design.columns]
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = None
        drops = 0
        while True:
            fit = fit_glm(cached, design, "poisson", active=active, start=start, robust=True, persist=False)
            if drops >= max_drops:
                return fit, active
            se = fit.std_err_hc0()
            best = None
            for j, pos in enumerate(fit.positions):
                if pos == 0 or any(fit.names[j].startswith(pr) for pr in protected):
                    continue
                z = fit.coef[j] / se[j] if se[j] > 0 else float("nan")
                pv = two_sided_p(z)
                pv = 1.0 if math.isnan(pv) else pv
                if best is None or pv >= best[0]:
                    best = (pv, pos)
            if best is None or best[0] <= p_thresh:
                return fit, active
            active = [p for p in active if p != best[1]]
            start = fit.coefs
            drops += 1
    finally:
        cached.unpersist()


def coefficient_table(spark, fit: GlmFit, errors: str = "hc0", with_ci: bool = False):
    """Rows (position, term, coef, std_err, z, pvalue[, ci_low, ci_high])."""
    se = fit.std_err_hc0() if errors == "hc0" else fit.std_err_model()
    rows = []
    for j, pos in enumerate(fit.positions):
        c = float(fit.coef[j])
        s = float(se[j]) if se[j] == se[j] else None
        z = c / s if s else None
        pv = two_sided_p(z) if z is not None else None
        row = [int(pos), fit.names[j], c, s, z, pv]
        if with_ci:
            row += [c - _Z975 * s if s is not None else None, c + _Z975 * s if s is not None else None]
        rows.append(tuple(row))
    schema = "position int, term string, coef double, std_err double, z double, pvalue double"
    if with_ci:
        schema += ", ci_low double, ci_high double"
    return spark.createDataFrame(rows, schema)


def predict_count(design: GlmDesign, coefs: dict[int, float], exposure: str = "exposure", floor: float = 1e-12) -> Column:
    """max(exp(x'beta + ln exposure), floor) as a shuffle-free column expression."""
    eta = design.linear_predictor(coefs) + F.log(F.col(exposure))
    return F.greatest(F.exp(eta), F.lit(floor))


def predict_probability(design: GlmDesign, coefs: dict[int, float]) -> Column:
    """Logistic probability 1/(1+exp(-x'beta)), clipped to [0, 1]."""
    eta = design.linear_predictor(coefs)
    return F.least(F.greatest(F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)), F.lit(0.0)), F.lit(1.0))
