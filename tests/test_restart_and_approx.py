"""The restartable load's laws, and the rank-error bound of the approximate deciles."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from cartwright.plans import reports as R
from cartwright.plans.approx import approx_spend_deciles
from cartwright.plans.publish import order_lines_by_name, restart_safe_ingest
from cartwright.sources.tables import read_export_lines, read_store
from conftest import data_root, rows_of_spark

LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _lines(store):
    return sorted(rows_of_spark(order_lines_by_name(store)), key=repr)


def test_stop_and_resume_equals_one_run_and_rerun_changes_nothing(spark):
    folder = os.path.join(data_root(), "sf0.01")
    store, lines = read_store(spark, folder), read_export_lines(spark, folder)
    whole = restart_safe_ingest(spark, store, lines, tempfile.mkdtemp(prefix="restart-a-"), load_time=LOAD_TIME)
    state = tempfile.mkdtemp(prefix="restart-b-")
    restart_safe_ingest(spark, store, lines, state, batches_per_commit=5, stop_after=1, load_time=LOAD_TIME)
    resumed = restart_safe_ingest(spark, store, lines, state, batches_per_commit=5, load_time=LOAD_TIME)
    assert _lines(resumed) == _lines(whole)
    again = restart_safe_ingest(spark, whole, lines, tempfile.mkdtemp(prefix="restart-c-"), load_time=LOAD_TIME)
    assert _lines(again) == _lines(whole)
    stored_lines = read_store(spark, folder).order_items.count()
    assert whole.order_items.count() >= stored_lines


def _check_bound(rows_exact, rows_approx):
    n = len(rows_exact)
    order = sorted(rows_exact, key=lambda r: (-r[1], r[0]))
    pos = {cid: i for i, (cid, _) in enumerate(order)}
    q, r = divmod(n, 10)
    exact = []
    for b in range(1, 11):
        exact += [b] * (q + 1 if b <= r else q)
    slack = int(0.01 * n)
    for cid, _, decile in rows_approx:
        p = pos[cid]
        allowed = set(exact[max(0, p - slack):min(n - 1, p + slack) + 1])
        assert decile in allowed, (cid, p, decile, allowed)


def test_approx_deciles_stay_within_the_bound(spark):
    folder = os.path.join(data_root(), "sf0.01")
    s = read_store(spark, folder)
    spend = R.customer_spend(s.customers, s.orders)
    exact = [(r.customer_id, r.total_spent) for r in spend.collect()]
    approx = [(r.customer_id, r.total_spent, r.clv_decile) for r in approx_spend_deciles(spend).collect()]
    assert len(approx) == len(exact)
    _check_bound(exact, approx)


def test_approx_deciles_split_a_huge_tie(spark):
    rng = random.Random(3)
    # Made-up spend: a third of all customers share one value.
    rows = [(i, Decimal("50.00") if i % 3 == 0 else Decimal(rng.randint(1, 100000)) / 100) for i in range(6000)]
    spend = spark.createDataFrame(rows, "customer_id long, total_spent decimal(20,2)").repartition(6)
    approx = [(r.customer_id, r.total_spent, r.clv_decile) for r in approx_spend_deciles(spend).collect()]
    _check_bound(rows, approx)
