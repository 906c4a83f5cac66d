"""From raw documents to shards of training data, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one before it
kept, and returns them with the same columns; the last returns each one's shard. Between
the stages the documents are written as Parquet and read again. ``folder`` holds the
``labels`` and ``benchmark`` tables.

Decisions name documents by ``doc_id``. A document without one is never removed by the
first three stages; of rows that repeat an id, deduplication keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.mixing import take_mix
from cartwright.llm.near_duplicates import near_duplicates
from cartwright.llm.phrase_index import benchmark_overlap
from cartwright.llm.quality import score_quality
from cartwright.llm.queries import GOOD, held_out
from cartwright.llm.sharding import shard_documents
from cartwright.llm.storage import land
from cartwright.sources.tables import read_parquet_table

SHARDS = 8
#: Share of common word sequences, in percent, from which documents are near-duplicates.
DUPLICATE_PERCENT = 80


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    return docs.join(land(removed.select("doc_id").distinct(), "removed"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    labels = read_parquet_table(spark, folder, "labels").where(~held_out())
    return _without(docs, score_quality(docs, labels).where(F.col("score") < GOOD))


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    single = _without(docs, near_duplicates(docs, percent=DUPLICATE_PERCENT).where("NOT kept"))
    repeated = land(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    once = single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return single.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that repeat ten words in a row of a benchmark item, or a whole shorter one."""
    found = benchmark_overlap(docs, read_parquet_table(spark, folder, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them twice, until each source has its target of words."""
    return take_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of each document of the mix."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_parquet_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
