"""Streaming jobs over a folder of tables: each runs its stream over everything
available (``availableNow``), then returns the current result.

State (stream checkpoints, change tables, landing, store versions) lives in a folder
below ``spark.checkpoint.dir``; running a job again with the same ``state_dir``
resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.jobs import REPORT_LOAD_TIME
from cartwright.plans.commits import with_commits
from cartwright.plans.publish import orders_with_names
from cartwright.plans.staging import batch_acceptance
from cartwright.session import fresh_dir
from cartwright.sources.tables import read_parquet_table, read_store
from cartwright.streaming import ingest as SI
from cartwright.streaming import reports as SR


def streamed_monthly_revenue(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Monthly paid revenue and growth, maintained from a stream of order headers."""
    state_dir = state_dir or fresh_dir(spark, "stream_monthly_revenue")
    orders = SR.orders_stream(spark, folder)
    SR.run_totals_stream(SR.monthly_totals_stream(orders), state_dir).awaitTermination()
    return SR.monthly_report_from_totals(spark, state_dir)


def streamed_channel_performance(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Channel revenue report, maintained from a stream of order headers."""
    state_dir = state_dir or fresh_dir(spark, "stream_channel_performance")
    orders = SR.orders_stream(spark, folder)
    SR.run_totals_stream(SR.channel_totals_stream(orders), state_dir).awaitTermination()
    return SR.channel_report_from_totals(spark, state_dir, read_store(spark, folder).channels)


def streamed_batch_acceptance(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Verdict per export batch from streamed lines; rejected batches' lines are quarantined."""
    state_dir = state_dir or fresh_dir(spark, "stream_batch_acceptance")
    lines = SI.export_lines_stream(spark, folder)
    SI.run_landing_stream(lines, state_dir).awaitTermination()
    landed = SI.read_landing(spark, f"{state_dir}/landing")
    verdicts = batch_acceptance(landed)
    SI.quarantine_rejected(landed, verdicts, fresh_dir(spark, "quarantine"))
    return verdicts


def streamed_ingest_orders(spark: SparkSession, folder: str, state_dir: str | None = None,
                           expected_lines: DataFrame | None = None) -> DataFrame:
    """Load streamed export lines batch by batch; returns the orders table afterwards.

    ``expected_lines`` (``batch_id``, ``lines``) tells how many lines each batch has; by default the
    table ``export_manifest`` does. After each micro-batch all batches whose turn has come are
    loaded, each as a commit of what it changes in the six tables. When everything has streamed,
    complete batches that wait for incomplete ones are loaded too.
    """
    state_dir = state_dir or fresh_dir(spark, "stream_ingest")
    store = read_store(spark, folder)
    if expected_lines is None:
        expected_lines = read_parquet_table(spark, folder, "export_manifest").withColumnRenamed("line_count", "lines")

    def load(pass_incomplete: bool = False) -> None:
        SI.load_ready_batches(spark, store, state_dir, expected_lines, REPORT_LOAD_TIME, pass_incomplete)

    SI.run_landing_stream(SI.export_lines_stream(spark, folder), state_dir, after_landing=load).awaitTermination()
    load(pass_incomplete=True)
    return orders_with_names(with_commits(spark, store, f"{state_dir}/store"))
