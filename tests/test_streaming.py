"""Streamed reports and loads equal their batch versions, across restarts and late data."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from cartwright import jobs
from cartwright.plans import reports as R
from cartwright.plans.commits import read_log, with_commits
from cartwright.plans.publish import restart_safe_ingest
from cartwright.plans.staging import batch_acceptance
from cartwright.schemas import RAW_EXPORT_SCHEMA
from cartwright.sources.tables import read_export_lines, read_store
from cartwright.streaming import ingest as SI
from cartwright.streaming import jobs as SJ
from cartwright.streaming import reports as SR
from conftest import assert_same_rows, data_root, rows_of_spark


def test_monthly_stream_with_late_orders_and_restart(spark):
    folder = os.path.join(data_root(), "sf0.01")
    orders = read_store(spark, folder).orders
    src = tempfile.mkdtemp(prefix="orders-arriving-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    # Later months arrive first; the earlier (late) orders arrive in a second run.
    orders.where("order_date >= '2025-01-01'").write.parquet(os.path.join(src, "shop_orders.parquet"))
    stream = SR.orders_stream(spark, src)
    SR.run_totals_stream(SR.monthly_totals_stream(stream), state).awaitTermination()
    first = SR.monthly_report_from_totals(spark, state)
    assert first.where("month < '2025-01'").count() == 0
    orders.where("order_date < '2025-01-01'").write.mode("append").parquet(os.path.join(src, "shop_orders.parquet"))
    stream = SR.orders_stream(spark, src)
    SR.run_totals_stream(SR.monthly_totals_stream(stream), state).awaitTermination()
    assert_same_rows(rows_of_spark(SR.monthly_report_from_totals(spark, state)),
                     rows_of_spark(R.monthly_revenue_growth(orders)), ordered=True)


def test_channel_stream_equals_batch(spark):
    folder = os.path.join(data_root(), "odd")
    assert_same_rows(rows_of_spark(SJ.streamed_channel_performance(spark, folder)),
                     rows_of_spark(jobs.channel_performance_report(spark, folder)), ordered=True)


def test_streamed_batch_verdicts_equal_batch(spark):
    folder = os.path.join(data_root(), "odd")
    assert_same_rows(rows_of_spark(SJ.streamed_batch_acceptance(spark, folder)),
                     rows_of_spark(batch_acceptance(read_export_lines(spark, folder))))


def test_streamed_load_equals_batch_load(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert_same_rows(rows_of_spark(SJ.streamed_ingest_orders(spark, folder)),
                     rows_of_spark(jobs.orders_after_load(spark, folder)))


def test_a_batch_waits_until_all_its_lines_have_arrived(spark):
    """The tables are folders of part files; half of one batch comes in a second run."""
    source = os.path.join(data_root(), "sf0.001")
    folder, state = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="stream-state-")
    for name in ("channels", "customers", "addresses", "products", "orders", "order_items"):
        spark.read.parquet(f"{source}/shop_{name}.parquet").repartition(2).write.parquet(f"{folder}/shop_{name}.parquet")
    lines = read_export_lines(spark, source)
    counts = lines.groupBy("batch_id").agg(F.count_distinct("line_no").alias("lines")).orderBy("batch_id")
    parted = counts.join(batch_acceptance(lines).where("accepted"), "batch_id").orderBy("batch_id").first().batch_id
    late = (F.col("batch_id") == parted) & (F.col("line_no") % 2 == 0)
    lines.where(~late).repartition(3).write.parquet(f"{folder}/export_lines.parquet")
    SJ.streamed_ingest_orders(spark, folder, state, expected_lines=counts)
    log = read_log(spark, f"{state}/store")
    assert log.where(F.col("batch_id") == parted).count() == 0 and log.count() == counts.count() - 1
    lines.where(late).write.mode("append").parquet(f"{folder}/export_lines.parquet")
    SJ.streamed_ingest_orders(spark, folder, state, expected_lines=counts)
    assert read_log(spark, f"{state}/store").count() == counts.count()
    assert with_commits(spark, read_store(spark, folder), f"{state}/store").order_items.count() == \
        jobs.table_sizes_after_load(spark, source).where("table_name = 'order_items'").first().row_count


def test_a_complete_batch_waits_for_those_before_it(spark, sf0001):
    """The first batch is still incomplete when the others have arrived."""
    state, store = tempfile.mkdtemp(prefix="stream-state-"), read_store(spark, sf0001)
    lines = read_export_lines(spark, sf0001).dropDuplicates(["batch_id", "line_no"])
    names = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    expected = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    first_line = (F.col("batch_id") == names[0]) & (F.col("line_no") == 2)

    def loaded_after(arriving, **kwargs):
        SI.land_new_lines(f"{state}/landing")(arriving, 0)
        SI.load_ready_batches(spark, store, state, expected, **kwargs)
        return [r.batch_id for r in read_log(spark, f"{state}/store").orderBy("seq").collect()]

    assert loaded_after(lines.where(~first_line)) == []
    assert loaded_after(lines.where(~first_line), pass_incomplete=True) == names[1:]
    assert loaded_after(lines.where(first_line)) == [*names[1:], names[0]]
    assert loaded_after(lines) == [*names[1:], names[0]]


def test_landing_reads_only_the_folders_of_arriving_batches(spark, sf0001):
    state, lines = tempfile.mkdtemp(prefix="stream-state-"), read_export_lines(spark, sf0001)
    SI.land_new_lines(state)(lines, 0)
    one, landed = lines.select("batch_id").first().batch_id, SI.read_landing(spark, state).count()
    others = [p for p in Path(state).glob("batch_id=*") if unquote(p.name) != f"batch_id={one}"]
    for folder in others:
        (folder / "part-0.parquet").write_text("no Parquet; made up, so that reading it fails")
    SI.land_new_lines(state)(lines.where(F.col("batch_id") == one), 1)
    assert others and spark.read.option("ignoreCorruptFiles", True).schema(RAW_EXPORT_SCHEMA).parquet(state).count() == landed


def test_late_lines_of_a_loaded_batch_are_an_error(spark):
    folder = os.path.join(data_root(), "sf0.001")
    store, lines, state = read_store(spark, folder), read_export_lines(spark, folder), tempfile.mkdtemp(prefix="late-")
    one = lines.where(F.col("batch_id") == lines.agg(F.min("batch_id")).first()[0])
    restart_safe_ingest(spark, store, one.where("line_no % 2 = 0"), state)
    with pytest.raises(ValueError, match="now has"):
        restart_safe_ingest(spark, store, one, state)


def test_landing_twice_adds_nothing(spark):
    folder = os.path.join(data_root(), "sf0.001")
    state = tempfile.mkdtemp(prefix="landing-")
    for _ in range(2):
        checkpoint_state = tempfile.mkdtemp(prefix="landing-checkpoint-")
        lines = SI.export_lines_stream(spark, folder)
        writer = (lines.writeStream.option("checkpointLocation", checkpoint_state)
                  .foreachBatch(SI.land_new_lines(f"{state}/landing")).trigger(availableNow=True).start())
        writer.awaitTermination()
    landed = SI.read_landing(spark, f"{state}/landing")
    distinct = read_export_lines(spark, folder).select("batch_id", "line_no").distinct().count()
    assert landed.count() == distinct
    assert landed.groupBy("batch_id", "line_no").count().where(F.col("count") > 1).count() == 0


def test_landed_lines_keep_the_order_of_their_file(spark):
    """A shuffle of whole lines would bring them into another order."""
    state = tempfile.mkdtemp(prefix="landing-order-")
    keys = spark.createDataFrame([("a", n) for n in reversed(range(2000))], "batch_id string, line_no long").coalesce(1)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW_EXPORT_SCHEMA if f.name not in keys.columns}
    SI.land_new_lines(f"{state}/landing")(keys.withColumns(missing), 0)
    assert [r.line_no for r in SI.read_landing(spark, f"{state}/landing").collect()] == list(reversed(range(2000)))
