"""Reading and writing the store tables and the export tables as Parquet."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.schemas import RAW_EXPORT_SCHEMA, STORE_SCHEMAS, STORE_TABLES


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_parquet_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                         files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a stream, whether it is one file or a folder of files.

    The path is a pattern that only this name matches: a stream takes a single file by
    pattern only. Files added to a folder later are picked up.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a store table's columns in schema order, cast to the declared types."""
    schema = STORE_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Store:
    """The six store tables as DataFrames."""

    channels: DataFrame
    customers: DataFrame
    addresses: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Store":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Store(**current)

    def items(self):
        return [(name, self.table(name)) for name in STORE_TABLES]


def read_store(spark: SparkSession, folder: str, prefix: str = "shop_",
               suffix: str = ".parquet") -> Store:
    """Read the six store tables stored as ``<folder>/<prefix><table><suffix>``."""
    base = folder.rstrip("/")
    return Store(**{t: conform(spark.read.parquet(f"{base}/{prefix}{t}{suffix}"), t)
                    for t in STORE_TABLES})


def empty_store(spark: SparkSession) -> Store:
    """Six empty store tables with their fixed schemas."""
    return Store(**{t: spark.createDataFrame([], STORE_SCHEMAS[t]) for t in STORE_TABLES})


def write_store(store: Store, folder: str, mode: str = "errorifexists") -> None:
    """Write the six tables as ``<folder>/<table>`` Parquet directories.

    The six writes are independent jobs; they are submitted from six threads so the
    cluster runs them side by side instead of one after another.
    """
    def write(item):
        name, df = item
        df.write.mode(mode).parquet(f"{folder.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=len(STORE_TABLES)) as pool:
        list(pool.map(write, store.items()))


def read_written_store(spark: SparkSession, folder: str) -> Store:
    """Read six tables written by :func:`write_store`."""
    base = folder.rstrip("/")
    return Store(**{t: conform(spark.read.schema(STORE_SCHEMAS[t]).parquet(f"{base}/{t}"), t)
                    for t in STORE_TABLES})


def read_export_lines(spark: SparkSession, folder: str, name: str = "export_lines") -> DataFrame:
    """Export lines as text: batch id, line number and the 26 export fields."""
    df = read_parquet_table(spark, folder, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_EXPORT_SCHEMA.fields])
