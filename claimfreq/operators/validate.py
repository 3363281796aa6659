"""Data-quality rules for a table: ranges of numbers and dictionaries of text,
all evaluated in one scan, with the reason for every row that fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimfreq.operators.profile import is_numeric

PROBLEMS = "array<struct<column: string, problem: string>>"


@dataclass(frozen=True)
class Rule:
    """What a column may hold: numbers from `low` to `high`, both included and either
    open if None, or one of the texts `allowed`, compared exactly. No value may be missing."""

    column: str
    low: float | None = None
    high: float | None = None
    allowed: tuple[str, ...] | None = None

    def problem(self, dtype: T.DataType) -> Column:
        """'missing' (null or NaN), 'range' or 'unknown', or null if the value is fine."""
        value = F.col(self.column)
        missing = value.isNull() | F.isnan(value) if is_numeric(dtype) else value.isNull()
        outside = F.lit(False)
        if self.low is not None:
            outside = outside | (value < self.low)
        if self.high is not None:
            outside = outside | (value > self.high)
        found = F.when(missing, "missing").when(outside, "range")
        return found if self.allowed is None else found.when(~value.isin(*self.allowed), "unknown")


def require_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """`df` itself if it has the expected columns and types, in any order. Otherwise a
    TypeError that names every column that is missing, unexpected or of another type."""
    want, have = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (expected, df.schema))
    faults = [f"{c} is missing" for c in want if c not in have]
    faults += [f"{c} is unexpected" for c in have if c not in want]
    faults += [f"{c} is {have[c]}, not {want[c]}" for c in want if c in have and have[c] != want[c]]
    if faults:
        raise TypeError(f"{table}: {'; '.join(faults)}")
    return df


def with_problems(df: DataFrame, rules: list[Rule], name: str = "problems") -> DataFrame:
    """`df` with one more column: what is wrong in each row, empty if nothing is."""
    found = [(r.column, r.problem(df.schema[r.column].dataType)) for r in rules]
    each = [F.when(p.isNotNull(), F.struct(F.lit(c).alias("column"), p.alias("problem"))) for c, p in found]
    return df.withColumn(name, F.array_compact(F.array(*each)).cast(PROBLEMS))
