"""Held-out accuracy of the quality and toxicity scores on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from cartwright.llm.quality import STATISTICS, Condition, score_quality, tree_rules
from cartwright.llm.toxicity import _class_model, letter_sequences, score_toxicity
from .texts import words

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(make_docs, odd_rows):
    r, rows, labels = random.Random(8), [], []
    vocabulary = words(4, 500)
    for i in range(100, 700):
        text = [r.choice(vocabulary) for _ in range(r.randint(20, 200))]
        bad, toxic = r.random() < 0.3, r.random() < 0.3
        if toxic:  # "zzuq" stands for an insult with changing endings
            text[r.randrange(len(text))] = "zzuq" + r.choice(vocabulary)[:3]
        rows.append((i, " | ".join(text) if bad else " ".join(text) + "."))
        labels.append((i, int(not bad), int(toxic)))
    return make_docs(rows + odd_rows), labels


@pytest.mark.parametrize("score, column", [(score_quality, 1), (score_toxicity, 2)])
def test_held_out_accuracy(spark, corpus, score, column):
    docs, labels = corpus
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(None, 1, 1), (101, None, None)], LABELS)
    got = score(docs, known).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    held = [x for x in labels if x[0] % 4 == 0]
    assert sum((scores[x[0]] >= 0.5) == x[column] for x in held) >= 0.97 * len(held)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_without_labels_all_scores_are_equal(spark, make_docs, score):
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in score(make_docs([(1, "a b"), (2, None)]), none).collect()} == {0.5}
    assert score(make_docs([]), none).count() == 0


def test_rules_of_a_tree():
    tree = "Tree 0 (weight 1.0):\n  If (feature 0 <= 2.5)\n   If (feature 1 > 1.0)\n    Predict: 1.0\n" \
           "   Else (feature 1 <= 1.0)\n    Predict: 0.0\n  Else (feature 0 > 2.5)\n   Predict: 0.0\n"
    low, high = Condition(STATISTICS[0], False, 2.5), Condition(STATISTICS[0], True, 2.5)
    second = [Condition(STATISTICS[1], above, 1.0) for above in (False, True)]
    assert set(tree_rules(tree)) == {(low,), (high,), *(tuple(sorted((low, s))) for s in second)}


def test_rare_letter_sequences_stay_in_large_models(spark):
    n = 4_100_000
    counts = spark.range(n).selectExpr("id AS code", "1L AS toxic", "0L AS ordinary")
    known, _ = _class_model(counts, spark.range(n).selectExpr("id AS suffix", "0.1D AS lower"))
    assert len(known) == n


def test_letter_sequences_stop_at_the_word():
    codes, starts = letter_sequences(b"ab  c ")
    texts = [int(c).to_bytes(8, "big").lstrip(b"\0") for c in codes]
    assert texts == [b"a", b"ab", b"ab ", b"c", b"c "] and starts.tolist() == [0, 3]
