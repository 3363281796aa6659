"""User edits of a table as DataFrame transformations: retyping a column,
adding a typed constant, choosing features from the schema, and merging a
keyed change feed (upserts and deletes) into a table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimfreq.operators.profile import is_numeric


def cast_column(df: DataFrame, column: str, kind: str) -> DataFrame:
    """Retype `column` to 'int', 'float', 'str' or 'category'.

    Text that is not a number becomes NULL for 'int' and 'float'. An 'int' cast
    fails as a whole (at execution) if any value has a fractional part.
    'category' is text marked nominal in the column metadata.
    """
    c = F.col(column)
    src = df.schema[column].dataType
    if kind == "float":
        out = c.cast("double") if is_numeric(src) else c.try_cast("double")
    elif kind == "int":
        as_double = c.cast("double") if is_numeric(src) else c.try_cast("double")
        fractional = as_double.isNotNull() & ~F.isnan(as_double) & (as_double != F.floor(as_double))
        out = F.when(fractional, F.raise_error(F.lit(f"cannot cast {column} to int: a value has a fractional part"))).otherwise(
            as_double.cast("long")
        )
        out = out.cast("long")
    elif kind in ("str", "category"):
        out = c.cast("string")
    else:
        raise ValueError(f"unknown type {kind!r}; use int, float, str or category")
    result = df.withColumn(column, out)
    if kind == "category":
        result = result.withMetadata(column, {"nominal": True})
    return result


_DIGITS = re.compile(r"[0-9]+")


def typed_constant(text: str):
    """Type a user's text: empty -> NULL, only digits -> int, a number -> float,
    anything else -> the text itself. So '-3' is the float -3.0."""
    if text == "":
        return None, T.StringType()
    if _DIGITS.fullmatch(text):
        return int(text), T.LongType()
    try:
        return float(text), T.DoubleType()
    except ValueError:
        return text, T.StringType()


def add_constant(df: DataFrame, name: str, text: str) -> DataFrame:
    """Add (or overwrite) column `name` holding the typed constant of `text`."""
    value, dtype = typed_constant(text)
    return df.withColumn(name, F.lit(value).cast(dtype))


def select_features(df: DataFrame, target: str, exposure: str | None = None, split: str | None = None, id_col: str | None = None) -> DataFrame:
    """Features are all columns but the roles, in table order; numeric types
    are encoded 'linear', all others 'categorical'. Returns (position, feature,
    encoding), computed from the schema alone."""
    skip = {c for c in (target, exposure, split, id_col) if c}
    rows = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        rows.append((len(rows) + 1, f.name, "linear" if is_numeric(f.dataType) else "categorical"))
    return df.sparkSession.createDataFrame(rows, "position int, feature string, encoding string")


def latest_changes(changes: DataFrame, key: str, value_columns: list[str], time_col: str = "changed_at", id_col: str = "change_id", op_col: str = "op") -> DataFrame:
    """The winning change per key: greatest (time, change id). Duplicate
    deliveries carry equal values, so they cannot change the winner, and the
    aggregate is combined map-side, so a key with very many changes is cheap."""
    order = F.struct(F.col(time_col), F.col(id_col))
    image = F.struct(F.col(op_col).alias("op"), *[F.col(c) for c in value_columns])
    return changes.groupBy(key).agg(F.max_by(image, order).alias("_img")).select(key, "_img.*")


def apply_changes(table: DataFrame, changes: DataFrame, key: str, time_col: str = "changed_at", id_col: str = "change_id", op_col: str = "op", delete_value: str = "delete") -> DataFrame:
    """Current table after a change feed: per key the latest change wins; a
    delete removes the key, an insert or update replaces the whole row with the
    change's values (NULLs included). Keys without changes are unchanged.
    Arrival order of the feed does not matter."""
    values = [c for c in table.columns if c != key]
    latest = latest_changes(changes, key, values, time_col, id_col, op_col)
    untouched = table.join(latest.select(key), key, "left_anti")
    upserts = latest.filter(F.col("op") != F.lit(delete_value)).select(key, *values)
    return untouched.unionByName(upserts)
