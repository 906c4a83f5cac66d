"""The operators applied to whole tables of documents, pages and embeddings.

Each function takes a session and the folder that holds the tables and returns one row
per row of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.main_text import extract_main_text, extract_visible_text
from cartwright.llm.mixing import mix_sources
from cartwright.llm.near_duplicates import near_duplicates
from cartwright.llm.personal_data import BASE_KINDS, find_personal_data
from cartwright.llm.phrase_index import benchmark_overlap
from cartwright.llm.quality import score_quality
from cartwright.llm.sharding import shard_documents
from cartwright.llm.similar_vectors import similar_vectors
from cartwright.llm.site_lines import drop_site_lines
from cartwright.llm.source_divergence import source_divergence
from cartwright.llm.text_likelihood import score_likelihood
from cartwright.llm.toxicity import score_toxicity
from cartwright.llm.word_runs import collapse_runs
from cartwright.sources.tables import read_parquet_table

#: Scores from which a document counts as good and as toxic.
GOOD, TOXIC = 0.3, 0.5


def held_out(id_column: str = "doc_id", parts: int = 5) -> Column:
    """Whether a document is kept for testing: one in ``parts`` (a fifth) of the ids, by their CRC-32."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    labels = read_parquet_table(spark, folder, "labels").where(~held_out())
    scored = score_quality(read_parquet_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    labels = read_parquet_table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(read_parquet_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = benchmark_overlap(read_parquet_table(spark, folder, "documents"), read_parquet_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def pages_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the lines that its host repeats on many pages."""
    return drop_site_lines(extract_visible_text(read_parquet_table(spark, folder, "pages")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and component of every embedding, by a cosine of 0.9 or more."""
    return similar_vectors(read_parquet_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix_sources(read_parquet_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_parquet_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of nearly equal bytes."""
    placed = shard_documents(read_parquet_table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_parquet_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_parquet_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document by a model of nine tenths of them, and by word frequencies."""
    kept_out = held_out(parts=10)
    scored = score_likelihood(read_parquet_table(spark, folder, "documents"), ~kept_out)
    return scored.select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one with most repeats, and hashes of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    # An exact comparison of length / period: both runs' lengths times the other's period.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda most, run: F.when(
        run["length"] * most["period"] > most["length"] * run["period"], run).otherwise(most))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_word_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the typical terms of each."""
    return source_divergence(read_parquet_table(spark, folder, "documents"))
