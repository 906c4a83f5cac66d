"""Revenue followed batch by batch against a plain replay, in one run and in two."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from cartwright.plans.live_revenue import revenue_after_each_batch
from cartwright.plans.reports import monthly_totals
from cartwright.plans.staging import accepted_staging, staged_with_violation_counts
from cartwright.sources.tables import read_export_lines, read_store


def replay(orders, lines):
    """Apply the batches one by one; returns the rows expected and the orders afterwards."""
    state = [[r.shopify_order_name, r.order_date.strftime("%Y-%m"), r.total_price, r.financial_status] for r in orders]
    by_name, batches, out = defaultdict(list), defaultdict(lambda: defaultdict(list)), []
    for row in state:
        by_name[row[0]].append(row)
    for r in lines:
        batches[r.batch_id][r.order_name].append(r)

    def report():
        totals = defaultdict(lambda: [0, Decimal(0)])
        for _, month, total, status in state:
            if status == "paid":
                totals[month][0] += 1
                totals[month][1] += total
        return totals

    before = report()
    for batch in sorted(batches):
        for name, rows in batches[batch].items():
            r = min(rows, key=lambda r: (-r.created_at.timestamp(), r.line_no))
            if name not in by_name:
                by_name[name].append([name, r.created_at.strftime("%Y-%m"), r.total, None])
                state.append(by_name[name][0])
            for order in by_name[name]:
                order[3] = r.financial_status
        after = report()
        out += [(batch, month, before[month][0], after[month][0], before[month][1], after[month][1])
                for month in {*before, *after} if before[month] != after[month]]
        before = after
    return sorted(out), {m: tuple(t) for m, t in before.items() if t[0]}


def test_followed_revenue_equals_a_replay(spark, sf0001, tmp_path):
    orders = read_store(spark, sf0001).orders
    lines = accepted_staging(staged_with_violation_counts(read_export_lines(spark, sf0001)))
    expected, totals = replay(orders.collect(), lines.collect())
    assert sorted(map(tuple, revenue_after_each_batch(spark, orders, lines, f"{tmp_path}/once").collect())) == expected

    half = expected[len(expected) // 2][0]
    for part in (lines.where(lines.batch_id < half), lines, lines):
        got = revenue_after_each_batch(spark, orders, part, f"{tmp_path}/twice")
    assert sorted(map(tuple, got.collect())) == expected
    last = spark.read.parquet(f"{tmp_path}/twice/runs").orderBy("seq").collect()[-1].run
    assert {r.month: (r.total_orders, r.monthly_revenue) for r in spark.read.parquet(f"{last}/totals").collect()} == totals
    assert totals != {r.month: (r.total_orders, r.monthly_revenue) for r in monthly_totals(orders).collect()}
