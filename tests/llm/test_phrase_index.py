"""Phrases found through the index against a plain search of every text."""

from __future__ import annotations

import re
import tracemalloc
from urllib.parse import urlsplit

import numpy as np
import pyarrow.dataset as ds
from pyspark.sql import functions as F

from cartwright.llm.phrase_index import SEGMENT_WORDS, SEGMENTS_AT_ONCE, benchmark_overlap, build_index, find_phrases, search_index
from cartwright.llm.storage import land
from .texts import words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_overlap_equals_plain_search(spark, make_docs, odd_rows):
    item = words(5, 30)
    items = [(1, " ".join(item)), (2, "Short-item, here"), (3, None), (4, "  "), (None, "one two"), (1, " ".join(words(6, 12)))]
    rows = [*odd_rows, (20, "x " + " ".join(item[3:13]).upper() + "! y"), (21, " ".join(item[3:12])), (22, "a short item: here"),
            (23, " ".join(item + item[:11])), (24, "short item"), (25, "here")]
    got = benchmark_overlap(make_docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = []
    for doc, text in rows:
        text, hit, found = plain(text), set(), set()
        for number, content in items:
            content = plain(content)
            n = min(10, len(content))
            windows = {tuple(content[i:i + n]) for i in range(len(content) - n + 1)} if n and number else set()
            for i in range(len(text) - n + 1):
                if tuple(text[i:i + n]) in windows:
                    hit.update(range(i, i + n)), found.add(number)
        expected.append((doc, len(text), len(hit), sorted(found)))
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=str) == sorted(expected, key=str)


def test_proximity_matches_allow_inserted_words(spark, make_docs):
    index = build_index(make_docs([(1, "alpha beta gamma delta"), (2, "alpha beta so gamma delta"), (3, "delta gamma")]))
    items = spark.createDataFrame([(9, "alpha beta gamma delta")], "item_id long, text string")
    exact = {r.id for r in search_index(index, items).collect() if r.matches}
    near = {r.id: r.matches for r in search_index(index, items, slop=1).collect() if r.matches}
    assert exact == {1} and set(near) == {1, 2}
    assert (near[2][0]["first"], near[2][0]["last"]) == (0, 4)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(make_docs([]), none).count() == 0
    assert [r.n_hit for r in benchmark_overlap(make_docs([(1, "a b")]), none).collect()] == [0]


def rows_read_together(df):
    """The most rows of a table that its files hold in one row group."""
    return max(group.num_rows for part in ds.dataset([urlsplit(f).path for f in df.inputFiles()]).get_fragments() for group in part.row_groups)


def test_large_rows_are_landed_in_small_groups(spark):
    landed = land(spark.range(0, 10, 1, 1), "large_rows", 3)
    assert rows_read_together(landed) == 3 and landed.count() == 10


def test_few_segments_are_in_memory_at_once(spark):
    docs = spark.range(0, 2 * SEGMENTS_AT_ONCE + 1, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), F.lit(SEGMENT_WORDS)).alias("text"))
    index = build_index(docs)
    assert index.count() == 2 * SEGMENTS_AT_ONCE + 1
    assert rows_read_together(index) == SEGMENTS_AT_ONCE


def test_phrases_of_frequent_words_need_bounded_memory():
    # Three words in turn, each 100,000 times: every phrase has as many places to begin at.
    counts = np.full(3, 100_000)
    starts, places = np.arange(3) * 100_000, np.arange(300_000).reshape(-1, 3).T.ravel().astype(np.int32)
    phrases = np.array([[0, 0, 1]] * 99 + [[0, 1, 2]])
    tracemalloc.start()
    which, first, last = find_phrases(phrases, starts, counts, places, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(which) == {99} and first.tolist() == list(range(0, 300_000, 3)) and (last == first + 2).all()
    assert peak < 150e6
