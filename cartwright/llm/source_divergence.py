"""How much the sources of each language differ in the words that they use.

Each language gets its own vocabulary and exact sparse count vectors from Spark ML's
``CountVectorizer``. The vectors are summed by source, still sparse, and the sums are
compared pair by pair. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.storage import land
from cartwright.session import fresh_dir

#: A language keeps the terms that occur in at least this many of its documents.
MIN_DOCUMENTS = 30
#: The vocabulary has no other limit than that of the integers that number it.
VOCABULARY = 2**31 - 1
#: Rates are in parts of this many, after this was added to each term's count.
PARTS, ADDED = 1_000_000_000, 5
#: Terms that one task compares at once, for all sources of a language.
BLOCK = 8192
#: Terms reported for each source.
TOP_TERMS = 50

#: Terms are runs of letters A-Z, a-z and characters beyond ASCII. Letters A-Z become small, all other bytes a space.
_TERM_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))


def _join_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each text as one string, which is stored faster than a list of them."""
    for batch in batches:
        terms = [b" ".join(text.as_py().translate(_TERM_BYTES).split()) for text in batch.column(2).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(terms, pa.binary()).cast(pa.string())],
                                         ["lang", "source", "terms"])


def _count_terms(docs: DataFrame, lang_no: int) -> tuple[DataFrame, DataFrame, int]:
    """Counts of one language's kept terms by source, the terms by number, and how many there are."""
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=MIN_DOCUMENTS, vocabSize=VOCABULARY).fit(docs)
    vocabulary = model.vocabulary
    empty = vocabulary.index("")
    number = F.when(F.col("e.indices") > empty, F.col("e.indices") - 1).otherwise(F.col("e.indices"))
    vector = F.unwrap_udt("vector")
    counts = (model.transform(docs).select("group_no", vector.alias("v"))
              .select("group_no", F.explode(F.arrays_zip("v.indices", "v.values")).alias("e"))
              .where(F.col("e.indices") != empty)
              .groupBy("group_no", number.alias("term_no")).agg(F.sum("e.values").cast("long").alias("n")))
    del vocabulary[empty]
    terms = docs.sparkSession.createDataFrame(pa.table({"term_no": pa.array(range(len(vocabulary)), pa.int32()),
                                                        "term": pa.array(vocabulary, pa.string())}))
    return counts.withColumn("lang_no", F.lit(lang_no)), terms.withColumn("lang_no", F.lit(lang_no)), len(vocabulary)


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in ``PARTS``, rounded down, plus 1; 0 where the language keeps no terms."""
    wide = [c.cast("decimal(20,0)") for c in (count + ADDED, total + ADDED * terms)]
    return F.when(terms > 0, 1 + F.call_function("div", F.lit(PARTS) * wide[0], wide[1])).otherwise(0)


def _distances(table: pa.Table) -> pa.Table:
    """Summed differences of each pair of sources over one block of terms.

    A row without ``place`` tells a source's rate for the terms it lacks. For each source,
    the differences to a constant come from its sorted rates; only the terms that the other
    source has are then looked at one by one.
    """
    table = table.sort_by([("group_no", "ascending"), ("place", "ascending")])
    groups, rate = table["group_no"].to_numpy(), table["rate"].to_numpy()
    place = table["place"].fill_null(-1).to_numpy()
    width = pc.max(table["width"]).as_py()
    base, listed = place < 0, place >= 0
    numbers, bases = groups[base], rate[base]
    groups, place, rate = np.searchsorted(numbers, groups[listed]), place[listed], rate[listed]
    starts = np.searchsorted(groups, np.arange(len(numbers) + 1))
    left, right, value = [], [], []
    for one in range(len(numbers) - 1):
        own = np.full(width, bases[one])
        own[place[starts[one]:starts[one + 1]]] = rate[starts[one]:starts[one + 1]]
        ordered = np.sort(own)
        below = np.r_[0, np.cumsum(ordered)]
        others = np.arange(one + 1, len(numbers))
        smaller = np.searchsorted(ordered, bases[others])
        total = bases[others] * (2 * smaller - width) + below[-1] - 2 * below[smaller]
        rest = slice(starts[one + 1], None)
        here = own[place[rest]]
        change = np.r_[0, np.cumsum(np.abs(here - rate[rest]) - np.abs(here - bases[groups[rest]]))]
        total += np.diff(change[starts[one + 1:] - starts[one + 1]])
        left.append(np.full(len(others), numbers[one])), right.append(numbers[others]), value.append(total)
    return pa.table({k: pa.array(np.concatenate([np.empty(0, np.int64), *v]), pa.int64())
                     for k, v in {"one": left, "other": right, "value": value}.items()})


def _ranked(rows: DataFrame, part: str, most: int | None) -> DataFrame:
    """Number the items of each group by falling value; items of equal value by their UTF-8 bytes."""
    order = Window.partitionBy("group_no").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))
    return ranked.where(F.col("rank") <= most) if most else ranked


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      source_column: str = "source") -> DataFrame:
    """Compare the sources of each language by their rates of its terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the
    items are the other sources of the language, and the value is the sum of the differences
    between the two sources' rates over all kept terms. In part ``term`` they are the ``TOP_TERMS``
    terms that the source has most above the rate of its whole language, with that difference.

    A null text, language or source counts as an empty string, and repeated rows count each time.
    A source without any kept term takes part with the rates of absent terms. In a language that keeps no terms
    all pairs have the value 0. A table without rows gives none. Other columns are ignored; texts are read whole.

    Languages are worked on one after the other. The driver and the workers hold one language's vocabulary.
    """
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    spark = docs.sparkSession
    plain = docs.select(text(text_column).alias("text"), text(lang_column).alias("lang"), text(source_column).alias("source"))
    groups = plain.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents"))
    groups = land(groups.withColumn("group_no", F.monotonically_increasing_id()), "source_groups")
    langs = [r["lang"] for r in groups.groupBy("lang").agg(F.sum("documents").alias("n"))
             .where(F.col("n") >= MIN_DOCUMENTS).orderBy("lang").collect()]
    numbers = spark.createDataFrame([*enumerate(langs)], "lang_no int, lang string")
    tokens = _tokens_by_language(plain, groups, numbers)

    counted = [_count_terms(tokens(k), k) for k in range(len(langs))]
    none = spark.createDataFrame([], "group_no long, term_no int, n long, lang_no int")
    counts = land(_union([c for c, _, _ in counted], none), "source_terms")
    names = land(_union([t for _, t, _ in counted], none.select("term_no", F.lit("").alias("term"), "lang_no")), "terms")
    sizes = spark.createDataFrame([(k, size) for k, (_, _, size) in enumerate(counted)], "lang_no int, terms long")

    totals = counts.groupBy("group_no").agg(F.sum("n").alias("total"))
    groups = land(groups.join(numbers.join(sizes, "lang_no"), "lang", "left").join(totals, "group_no", "left")
                  .select("group_no", "lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                          F.coalesce("terms", F.lit(0)).alias("terms")), "source_totals")
    rates = land(counts.join(groups, "group_no")
                 .select("lang_no", "lang", "group_no", "term_no", "n", _rate(F.col("n"), F.col("total"), F.col("terms")).alias("rate")),
                 "source_rates")
    named = groups.select("group_no", "lang", "source")
    result = _pairs(rates, groups).unionByName(_typical_terms(rates, groups, names))
    return result.join(named, "group_no").select("lang", "source", "part", "item", "value", "rank")


def _union(tables: list[DataFrame], none: DataFrame) -> DataFrame:
    for table in tables:
        none = none.unionByName(table)
    return none


def _tokens_by_language(plain: DataFrame, groups: DataFrame, numbers: DataFrame) -> Callable[[int], DataFrame]:
    """Write the terms of each document into a folder for its language; returns a reader of one language."""
    path = fresh_dir(plain.sparkSession, "terms_by_language")
    keys = land(groups.join(numbers, "lang").select("lang", "source", "group_no", "lang_no"), "numbered_groups")
    (plain.select("lang", "source", "text").mapInArrow(_join_terms, "lang string, source string, terms string")
     .join(keys, ["lang", "source"]).select("group_no", "lang_no", "terms").write.partitionBy("lang_no").parquet(path))
    # All documents also get the empty term, so that no language's vocabulary is empty.
    terms = F.split(F.concat(F.lit(" "), "terms"), " ").alias("terms")
    return lambda k: plain.sparkSession.read.schema("group_no long, terms string").parquet(f"{path}/lang_no={k}").select("group_no", terms)


def _pairs(rates: DataFrame, groups: DataFrame) -> DataFrame:
    """Each source's distance to all others of its language."""
    block = F.call_function("div", F.col("term_no").cast("long"), F.lit(BLOCK))
    blocks = F.sequence(F.lit(0).cast("long"), F.call_function("div", F.greatest(F.col("terms") - 1, F.lit(0)), F.lit(BLOCK)))
    width = F.least(F.lit(BLOCK), F.col("terms") - F.col("block") * BLOCK).cast("long")
    absent = (groups.withColumn("block", F.explode(blocks))
              .select("lang", "block", "group_no", F.lit(None).cast("long").alias("place"),
                      _rate(F.lit(0), F.col("total"), F.col("terms")).cast("long").alias("rate"), width.alias("width")))
    present = rates.select("lang", block.alias("block"), "group_no", (F.col("term_no") % BLOCK).cast("long").alias("place"), "rate",
                           F.lit(None).cast("long").alias("width"))
    sums = land(present.unionByName(absent).groupBy("lang", "block").applyInArrow(_distances, "one long, other long, value long")
                .groupBy("one", "other").agg(F.sum("value").alias("value")), "source_distances")
    both = sums.unionByName(sums.select(F.col("other").alias("one"), F.col("one").alias("other"), "value"))
    items = groups.select(F.col("group_no").alias("other"), F.col("source").alias("item"))
    return _ranked(both.join(items, "other").select(F.col("one").alias("group_no"), "item", "value"), "pair", None)


def _typical_terms(rates: DataFrame, groups: DataFrame, names: DataFrame) -> DataFrame:
    """The terms that each source has most above its language's rate."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = (rates.groupBy("lang_no", "lang", "term_no").agg(F.sum("n").alias("n")).join(whole, "lang")
             .select("lang_no", "term_no", _rate(F.col("n"), F.col("total"), F.col("terms")).alias("usual")))
    above = (rates.join(usual.join(names, ["lang_no", "term_no"]), ["lang_no", "term_no"]).where(F.col("rate") > F.col("usual"))
             .select("group_no", F.col("term").alias("item"), (F.col("rate") - F.col("usual")).alias("value")))
    return _ranked(above, "term", TOP_TERMS)
