"""Feature encodings: category dummies, GLM design specification, tree input
rows and alignment of new rows to a stored design.

Levels and bin edges are learned once (small aggregations collected to the
Spark driver) and then applied as literal maps and comparison chains, so
encoding and scoring are shuffle-free projections that stay in generated code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfreq.operators.binning import quantile_edges, right_closed_bin

GLM_LINEAR = ["bonus_malus"]
GLM_BINNED = ["driver_age", "vehicle_age", "vehicle_power", "density"]
CATEGORIES = ["vehicle_brand", "fuel", "area", "region"]
TREE_NUMERIC = ["driver_age", "vehicle_age", "vehicle_power", "bonus_malus", "density"]


#: More levels than this over all columns are not categories, and no model of their width fits.
MOST_LEVELS = 10_000


def learn_levels(df: DataFrame, columns: list[str], most: int = MOST_LEVELS) -> dict[str, list[str]]:
    """Distinct non-null values per column, sorted by code point (one job).

    The result is the encoding's vocabulary and must be small; it is what a
    model's width is made of. More than `most` values raise a ValueError.
    """
    if not columns:
        return {}
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_fv")
    ).select("_fv.*")
    rows = stacked.filter(F.col("v").isNotNull()).distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"{', '.join(columns)}: more than {most} distinct values, too many to encode as categories")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["f"]].append(r["v"])
    # Spark orders strings by UTF-8 bytes, which is code point order; so does Python
    return {c: sorted(v) for c, v in out.items()}


def dummy_name(feature: str, level: str) -> str:
    return f"{feature}_{level}"


def one_hot(df: DataFrame, levels: dict[str, list[str]], key: str = "policy_id") -> DataFrame:
    """Long-form dummies: one row per (row, feature) whose value is non-null and
    not the feature's first (baseline) level: key, feature, level, dummy."""
    parts = []
    for f, lv in levels.items():
        kept = lv[1:]
        if not kept:
            continue
        hit = F.col(f).isin(kept)
        parts.append(
            F.when(hit, F.struct(F.lit(f).alias("feature"), F.col(f).alias("level"), F.concat(F.lit(f + "_"), F.col(f)).alias("dummy")))
        )
    if not parts:
        return df.select(key).limit(0).withColumns({"feature": F.lit(None).cast("string"), "level": F.lit(None).cast("string"), "dummy": F.lit(None).cast("string")})
    return df.select(key, F.explode(F.array_compact(F.array(*parts))).alias("_d")).select(key, "_d.*")


def dummy_list(levels: dict[str, list[str]]) -> Column:
    """Sorted array of the row's active dummy names (empty when none)."""
    parts = []
    for f, lv in levels.items():
        kept = lv[1:]
        if kept:
            parts.append(F.when(F.col(f).isin(kept), F.concat(F.lit(f + "_"), F.col(f))))
    if not parts:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*parts)))


@dataclass
class DesignColumn:
    position: int
    name: str
    feature: str
    kind: str  # linear | bin | level
    lo: float | None = None
    hi: float | None = None
    level: str | None = None
    bin: int | None = None


@dataclass
class GlmDesign:
    """A learned GLM design: linear terms, quantile-bin dummies and category
    dummies, in that order. Position 0 is the intercept `const`."""

    linear: list[str]
    bins: dict[str, list[float]]
    levels: dict[str, list[str]]
    columns: list[DesignColumn] = field(default_factory=list)

    def __post_init__(self):
        if not self.columns:
            self.columns = self._build()

    def _build(self) -> list[DesignColumn]:
        cols = []
        pos = 1
        for f in self.linear:
            cols.append(DesignColumn(pos, f, f, "linear"))
            pos += 1
        for f, edges in self.bins.items():
            for b in range(1, max(0, len(edges) - 1)):
                lo, hi = edges[b], edges[b + 1]
                cols.append(DesignColumn(pos, f"{f}_({lo:g},{hi:g}]", f, "bin", lo, hi, None, b))
                pos += 1
        for f, lv in self.levels.items():
            for level in lv[1:]:
                cols.append(DesignColumn(pos, dummy_name(f, level), f, "level", None, None, level))
                pos += 1
        return cols

    @property
    def names(self) -> list[str]:
        return ["const"] + [c.name for c in self.columns]

    def to_json(self) -> str:
        return json.dumps({"linear": self.linear, "bins": self.bins, "levels": self.levels})

    @classmethod
    def from_json(cls, text: str) -> "GlmDesign":
        d = json.loads(text)
        return cls(d["linear"], {k: list(v) for k, v in d["bins"].items()}, {k: list(v) for k, v in d["levels"].items()})

    def table(self, spark) -> DataFrame:
        rows = [(c.position, c.name, c.feature, c.kind, c.lo, c.hi, c.level) for c in self.columns]
        return spark.createDataFrame(
            rows, "position int, name string, feature string, kind string, lo double, hi double, level string"
        )

    # -- row encodings ---------------------------------------------------

    def linear_values(self, missing_as_zero: bool = True) -> Column:
        vals = []
        for f in self.linear:
            v = F.col(f).cast("double")
            vals.append(F.coalesce(v, F.lit(0.0)) if missing_as_zero else v)
        return F.array(*vals) if vals else F.array().cast("array<double>")

    def active_positions(self, active: list[int] | None = None) -> Column:
        """Array of design positions of the row's active dummies (restricted to
        `active` positions when given)."""
        keep = set(active) if active is not None else None
        parts = []
        by_feature: dict[str, list[DesignColumn]] = {}
        for c in self.columns:
            if c.kind in ("bin", "level") and (keep is None or c.position in keep):
                by_feature.setdefault(c.feature, []).append(c)
        for f, cols in by_feature.items():
            if cols[0].kind == "bin":
                b = right_closed_bin(F.col(f).cast("double"), self.bins[f])
                mapping = F.create_map(*[x for c in cols for x in (F.lit(c.bin), F.lit(c.position))])
                parts.append(F.try_element_at(mapping, b))
            else:
                mapping = F.create_map(*[x for c in cols for x in (F.lit(c.level), F.lit(c.position))])
                parts.append(F.try_element_at(mapping, F.col(f)))
        if not parts:
            return F.array().cast("array<int>")
        return F.array_compact(F.array(*parts)).cast("array<int>")

    def linear_predictor(self, coefs: dict[int, float]) -> Column:
        """Column expression of x'beta for position -> coefficient (0 = const);
        positions absent from `coefs` contribute nothing."""
        eta = F.lit(float(coefs.get(0, 0.0)))
        for i, f in enumerate(self.linear):
            c = next(col for col in self.columns if col.kind == "linear" and col.feature == f)
            if c.position in coefs:
                eta = eta + F.lit(float(coefs[c.position])) * F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        by_feature: dict[str, list[DesignColumn]] = {}
        for c in self.columns:
            if c.kind in ("bin", "level") and c.position in coefs:
                by_feature.setdefault(c.feature, []).append(c)
        for f, cols in by_feature.items():
            if cols[0].kind == "bin":
                b = right_closed_bin(F.col(f).cast("double"), self.bins[f])
                mapping = F.create_map(*[x for c in cols for x in (F.lit(c.bin), F.lit(float(coefs[c.position])))])
                eta = eta + F.coalesce(F.try_element_at(mapping, b), F.lit(0.0))
            else:
                mapping = F.create_map(*[x for c in cols for x in (F.lit(c.level), F.lit(float(coefs[c.position])))])
                eta = eta + F.coalesce(F.try_element_at(mapping, F.col(f)), F.lit(0.0))
        return eta


def learn_glm_design(
    df: DataFrame,
    linear: list[str] = GLM_LINEAR,
    binned: list[str] = GLM_BINNED,
    categories: list[str] = CATEGORIES,
    q: int = 10,
) -> GlmDesign:
    """Learn bin edges (deciles) and category levels on `df` (the training rows)."""
    bins = quantile_edges(df, binned, q) if binned else {}
    levels = learn_levels(df, categories)
    return GlmDesign(list(linear), bins, levels)


def clean_numeric(c: str) -> Column:
    """Value as double with NULL, NaN and infinities replaced by 0.0."""
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(0.0)).otherwise(v)


def tree_design(df: DataFrame, levels: dict[str, list[str]], numeric: list[str] = TREE_NUMERIC, key: str = "policy_id") -> DataFrame:
    """Tree input rows: key, y and e as doubles, cleaned numeric features and the
    sorted list of active dummy names."""
    return df.select(
        key,
        F.col("claim_count").cast("double").alias("y"),
        F.col("exposure").cast("double").alias("e"),
        *[clean_numeric(c).alias(c) for c in numeric],
        dummy_list(levels).alias("dummies"),
    )


def align_design(df: DataFrame, levels: dict[str, list[str]], numeric: list[str] = TREE_NUMERIC, key: str = "policy_id") -> DataFrame:
    """Conform new rows to a training encoding: numeric NULLs become 0.0 and only
    dummies known to the training design are kept (unseen levels and training
    baselines give none; training dummies absent from the rows are 0)."""
    return df.select(
        key,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        dummy_list(levels).alias("dummies"),
    )
