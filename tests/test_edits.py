"""User edits: retyping, typed constants, feature choice and change feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from claimfreq.operators import edit


def test_cast_rules(spark):
    # made-up text values for the test
    df = spark.createDataFrame([("1",), ("abc",), ("",), ("NaN",), ("2.0",)], "t string")
    assert [r["t"] for r in edit.cast_column(df, "t", "float").collect()][:3] == [1.0, None, None]
    ints = spark.createDataFrame([("1",), ("abc",), ("4",)], "t string")
    assert [r["t"] for r in edit.cast_column(ints, "t", "int").collect()] == [1, None, 4]
    frac = spark.createDataFrame([("1.5",)], "t string")
    with pytest.raises(Exception):
        edit.cast_column(frac, "t", "int").collect()
    cat = edit.cast_column(spark.createDataFrame([(7,)], "v long"), "v", "category")
    assert cat.first()["v"] == "7" and cat.schema["v"].metadata == {"nominal": True}


def test_typed_constant():
    assert edit.typed_constant("")[0] is None
    assert edit.typed_constant("12")[0] == 12
    assert edit.typed_constant("-3")[0] == -3.0 and isinstance(edit.typed_constant("-3")[0], float)
    assert edit.typed_constant("x1")[0] == "x1"


def test_select_features(spark):
    df = spark.createDataFrame([(1, 2.0, "a", 0.5, 3)], "policy_id long, x double, c string, exposure double, claim_count long")
    got = [(r["feature"], r["encoding"]) for r in edit.select_features(df, "claim_count", "exposure", None, "policy_id").collect()]
    assert got == [("x", "linear"), ("c", "categorical")]


def test_apply_changes_latest_wins_whatever_arrival_order(spark):
    t = dt.datetime(2025, 1, 1)
    table = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "IDpol long, v double")
    changes = spark.createDataFrame(
        [
            (5, 1, "update", t + dt.timedelta(days=2), 11.0),
            (4, 1, "update", t + dt.timedelta(days=3), 12.0),  # newer, arrived earlier
            (6, 2, "delete", t, None),
            (6, 2, "delete", t, None),  # delivered twice
            (7, 9, "insert", t, 90.0),
            (8, 3, "update", t, None),
            (9, 3, "update", t, 33.0),  # same time, greater id wins
        ],
        "change_id long, IDpol long, op string, changed_at timestamp, v double",
    )
    got = {r["IDpol"]: r["v"] for r in edit.apply_changes(table, changes, "IDpol").collect()}
    assert got == {1: 12.0, 3: 33.0, 9: 90.0}
