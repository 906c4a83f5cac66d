"""Removing the copies of files that arrived twice, and taking the lines of chosen files."""

from __future__ import annotations

import pytest

from cartwright.plans import publish
from cartwright.plans.audits import order_name_collisions
from cartwright.plans.staging import accepted_staging, dedupe_lines, line_blocks

LINES = "batch_id string, line_no long, email string"


def test_copies_are_removed_with_missing_keys(spark):
    once = [("a", 1, "x"), ("a", 2, None), ("b", 1, "x"), ("b", None, "y"), (None, 1, "z"), (None, None, None), ("c", 1, "x")]
    raw = spark.createDataFrame([*once, *once[:2], *once[3:6]], LINES)
    assert sorted(map(tuple, dedupe_lines(raw).collect()), key=str) == sorted(once, key=str)


def test_copies_are_sought_in_blocks_of_lines(spark):
    """A row for every line would take much memory with large files."""
    raw = spark.createDataFrame([("a", n, None) for n in (*range(-64, 6400), 70)], LINES)
    blocks = {r.block: (r.lines, r.numbers) for r in line_blocks(raw).collect()}
    assert blocks == {b: (65, 64) if b == 1 else (64, 64) for b in range(-1, 100)}


def test_lines_that_arrived_once_stay_where_they_are(spark):
    """A shuffle would bring them into another order."""
    raw = spark.createDataFrame([("a", n, f"mail {n}") for n in range(2000)], LINES).coalesce(1)
    assert [r.line_no for r in dedupe_lines(raw).collect()] == list(range(2000))


@pytest.fixture
def mixed_lines(spark):
    """Lines of seven files in turn, planned as if every table were large. A shuffle would bring them into another order."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.createDataFrame([(f"file {n % 7}", n, 0) for n in range(2000)], "batch_id string, line_no long, violations long").coalesce(1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_of_accepted_files_are_not_shuffled(mixed_lines):
    verdicts = mixed_lines.select("batch_id").distinct().selectExpr("batch_id", "true AS accepted")
    assert [r.line_no for r in accepted_staging(mixed_lines, verdicts).collect()] == list(range(2000))


def test_restartable_load_takes_lines_without_a_shuffle(spark, mixed_lines, monkeypatch, tmp_path):
    taken = []

    def stop(store, lines, *args, **kwargs):
        taken.extend(r.line_no for r in lines.collect())
        raise InterruptedError

    monkeypatch.setattr(publish, "plan_load", stop)
    with pytest.raises(InterruptedError):
        publish.restart_safe_ingest(spark, None, mixed_lines, str(tmp_path))
    assert taken == list(range(2000))


def test_only_order_names_with_several_uses_are_counted_by_value(spark):
    """Counting distinct values repeats every row, which takes much memory for names that have one use."""
    rows = [("a", 1, "#1", "x", "web"), ("a", 2, "#1", "x", "web"), ("a", 3, "#2", "x", "web"), ("b", 1, "#2", "y", None),
            ("a", 4, "#3", "x", "web"), ("b", 2, "#3", "x", "web"), ("b", 2, "#3", "x", "web")]
    found = order_name_collisions(spark.createDataFrame(rows, "batch_id string, line_no long, order_name string, email string, sales_channel string"))
    assert [tuple(r) for r in found.collect()] == [("#2", 1, 2, 2, 2)]
    assert "LeftSemi, (order_name" in found._jdf.queryExecution().optimizedPlan().toString()
