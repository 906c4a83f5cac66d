"""Export lines arriving as a stream: landing, batch verdicts and loading.

A file's lines may arrive over several micro-batches and a redelivered file arrives
again later. Each micro-batch is deduplicated on ``(batch_id, line_no)`` and only
lines not landed before are appended to the landing table, which is partitioned by
``batch_id`` so the check reads only the batches the micro-batch touches. A replayed
micro-batch therefore lands nothing twice.

Batch verdicts are computed from the landing table with the same rules as the batch
job. A batch is loaded once all its lines have landed and all batches before it are
loaded. What it changes is committed together with its name, so a restart neither loses
nor repeats a batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.plans.commits import commit_batches, read_log, with_commits
from cartwright.plans.ingest import plan_load
from cartwright.plans.staging import split_repeated
from cartwright.schemas import RAW_EXPORT_SCHEMA
from cartwright.sources.tables import Store, stream_parquet_table


def export_lines_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The ``export_lines`` table of a folder as a stream."""
    return stream_parquet_table(spark, folder, "export_lines", RAW_EXPORT_SCHEMA, files_per_trigger)


def read_landing(spark: SparkSession, landing: str) -> DataFrame | None:
    """The landed lines, or None before the first micro-batch landed anything."""
    try:
        return spark.read.schema(RAW_EXPORT_SCHEMA).parquet(landing)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def land_new_lines(landing: str):
    """A sink that appends the lines of a micro-batch that have not landed before.

    Files hold whole batches or large parts of them, so each task writes its lines where they
    belong; whole lines are shuffled only of files that a micro-batch holds twice.
    """
    def sink(micro: DataFrame, batch_id: int) -> None:
        spark = micro.sparkSession
        once, repeated = split_repeated(micro)
        fresh = once.unionByName(repeated.dropDuplicates(["batch_id", "line_no"]))
        landed = read_landing(spark, landing)
        if landed is not None:
            touched = [r.batch_id for r in micro.select("batch_id").distinct().collect()]  # names of the files that arrive now
            seen = landed.where(F.col("batch_id").isin(touched)).select("batch_id", "line_no")
            fresh = fresh.join(seen, ["batch_id", "line_no"], "left_anti")
        (fresh.select(*RAW_EXPORT_SCHEMA.fieldNames()).write.mode("append").option("compression", "zstd")
         .partitionBy("batch_id").parquet(landing))
    return sink


def run_landing_stream(lines: DataFrame, state_dir: str, available_now: bool = True,
                       after_landing: Callable[[], None] | None = None):
    """Start the stream that lands new export lines in ``<state_dir>/landing``.

    ``after_landing`` is called after each micro-batch.
    """
    sink = land_new_lines(f"{state_dir}/landing")

    def land_and_go_on(micro: DataFrame, batch_id: int) -> None:
        sink(micro, batch_id)
        if after_landing:
            after_landing()

    writer = (lines.writeStream
              .option("checkpointLocation", f"{state_dir}/landing_checkpoint")
              .foreachBatch(land_and_go_on))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def load_ready_batches(spark: SparkSession, store: Store, state_dir: str, expected_lines: DataFrame,
                       load_time: dt.datetime | None = None, pass_incomplete: bool = False) -> None:
    """Load landed batches whose turn has come, each as a commit in ``<state_dir>/store``.

    ``expected_lines`` holds the number of ``lines`` of each ``batch_id``: lines 2 to ``lines`` + 1 of
    the file. Batches are loaded in ascending order of their names, so a complete one waits for
    all before it, unless ``pass_incomplete`` is set. Batches without a number are never loaded.
    """
    landed = read_landing(spark, f"{state_dir}/landing")
    if landed is None:
        return
    loaded = read_log(spark, f"{state_dir}/store").where("batch_id IS NOT NULL").select("batch_id")
    waiting = expected_lines.select("batch_id", F.col("lines").alias("_expected")).distinct().join(loaded, "batch_id", "left_anti")
    arrived = (landed.select("batch_id", "line_no").join(F.broadcast(waiting), "batch_id")  # one row per file that is not loaded
               .where("line_no BETWEEN 2 AND _expected + 1").groupBy("batch_id").agg(F.count_distinct("line_no").alias("_arrived")))
    states = waiting.join(arrived, "batch_id", "left").select("batch_id", F.coalesce(F.col("_arrived") == F.col("_expected"), F.lit(False)).alias("complete"))
    ready = []
    for row in states.orderBy("batch_id").collect():
        if row.complete:
            ready.append(row.batch_id)
        elif not pass_incomplete:
            break
    if ready:
        current = with_commits(spark, store, f"{state_dir}/store")
        commit_batches(spark, plan_load(current, landed.where(F.col("batch_id").isin(ready)), load_time), f"{state_dir}/store")


def quarantine_rejected(landed: DataFrame, verdicts: DataFrame, out_dir: str) -> DataFrame:
    """Write the landed lines of rejected batches for review; returns them."""
    rejected = verdicts.where(~F.col("accepted")).select("batch_id")
    rows = landed.join(rejected, "batch_id", "left_semi")
    rows.write.mode("errorifexists").parquet(out_dir)
    return rows
