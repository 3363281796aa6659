"""Streaming jobs: results independent of batch boundaries and arrival order;
a restart neither loses nor double-counts input."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from claimfreq.sources import tables
from claimfreq.streaming import changes, claim_totals


def _write_parts(spark, rows, schema, folder, parts):
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, f"part{i}", name), os.path.join(folder, f"file{i}.parquet"))


def _ledger_rows():
    t = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(120):
        pol = 777 if i % 3 == 0 else 1000 + i % 17
        amount = None if i % 11 == 0 else float(i * 10 - 300)
        rows.append((pol, amount, f"C{i % 40}", t + dt.timedelta(days=i)))
    rows.append(rows[5])  # an exact repeat counts like any line
    return rows


def test_claim_totals_do_not_depend_on_batches(spark, tmp_path):
    rows = _ledger_rows()
    src = str(tmp_path / "ledger")
    _write_parts(spark, rows, tables.CLAIM_SCHEMA, src, 4)
    one_by_one = claim_totals.run_claim_totals(spark, src, str(tmp_path / "a"), max_files_per_trigger=1)
    all_at_once = claim_totals.run_claim_totals(spark, src, str(tmp_path / "b"))
    static = claim_totals.claim_total_updates(spark.createDataFrame(rows, tables.CLAIM_SCHEMA))
    want = sorted(tuple(r) for r in static.collect())
    assert sorted(tuple(r) for r in one_by_one.collect()) == want
    assert sorted(tuple(r) for r in all_at_once.collect()) == want
    assert one_by_one.agg(F.sum("n_lines")).first()[0] == len(rows)


def test_claim_totals_restart_counts_new_files_once(spark, tmp_path):
    rows = _ledger_rows()
    src = str(tmp_path / "ledger")
    _write_parts(spark, rows[:60], tables.CLAIM_SCHEMA, src, 2)
    out = str(tmp_path / "out")
    claim_totals.run_claim_totals(spark, src, out)
    # more ledger files arrive; the job is started again on the same checkpoint
    more = str(tmp_path / "more")
    _write_parts(spark, rows[60:], tables.CLAIM_SCHEMA, more, 2)
    for name in os.listdir(more):
        if name.endswith(".parquet"):
            os.replace(os.path.join(more, name), os.path.join(src, "late_" + name))
    again = claim_totals.run_claim_totals(spark, src, out)
    assert again.agg(F.sum("n_lines")).first()[0] == len(rows)


def test_change_feed_stream_equals_batch_merge(spark, tmp_path):
    t = dt.datetime(2025, 1, 1)
    base = [(i, 0, 0.5, "A", 5, 1, 30, 50, "B1", "Diesel", 100, "R1") for i in (1, 2, 3)]
    pol_path = str(tmp_path / "policies.parquet")
    spark.createDataFrame(base + [base[0]], tables.POLICY_SCHEMA).coalesce(1).write.parquet(pol_path)

    def change(cid, pol, op, day, exposure):
        vals = (None,) * 11 if op == "delete" else (1, exposure, "A", 5, 1, 30, 50, "B1", "Diesel", 100, "R1")
        return (cid, pol, op, t + dt.timedelta(days=day), *vals)

    feed = [
        change(10, 1, "update", 5, 0.9),
        change(11, 2, "delete", 1, None),
        change(12, 4, "insert", 2, 0.3),
        change(13, 1, "update", 3, 0.1),  # older than change 10, arrives later
        change(13, 1, "update", 3, 0.1),  # delivered twice
    ]
    src = str(tmp_path / "feed")
    _write_parts(spark, feed, tables.CHANGE_SCHEMA, src, 5)
    current = changes.run_policy_changes(spark, pol_path, src, str(tmp_path / "out"), max_files_per_trigger=1)
    got = {r["IDpol"]: r["Exposure"] for r in current.collect()}
    assert got == {1: 0.9, 3: 0.5, 4: 0.3}
