"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwright.session import fresh_dir


def land(df: DataFrame, label: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs only its own tasks, the
    rows are the same each time they are read, and joins see the table's real size.
    Spark holds some thousand rows in memory while it writes or reads them; rows of
    several megabytes need ``rows_at_once``, a limit to these.
    """
    path = fresh_dir(df.sparkSession, label)
    writer = df.write
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
