"""Likelihoods of texts against plain versions of both models."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from cartwright.llm import text_likelihood
from cartwright.llm.text_likelihood import DISCOUNT, END, LONGEST, score_likelihood

from .texts import words

LESSON = "doc_id % 4 != 0"


def plain_scores(rows):
    """Tokens, known tokens and likelihood by word frequency of each (id, text)."""
    def tokens(text):
        return [*(text or "").encode().lower().split(), b"\n"]

    counts = Counter(w for i, text in rows if i is not None and i % 4 for w in tokens(text))
    share = sum(counts.values()) + 0.1 * (len(counts) + 1)
    return sorted((i or -1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), sum(counts.values()),
                   pytest.approx(sum(math.log10((counts[w] + 0.1) / share) for w in tokens(t)))) for i, t in rows)


@pytest.mark.parametrize("share", [1e-6, 0.01])
def test_word_frequencies_of_odd_texts(make_docs, odd_rows, monkeypatch, share):
    monkeypatch.setattr(text_likelihood, "LEAST_WORDS", share)  # the greater share makes most words take the join
    got = score_likelihood(make_docs(odd_rows), F.expr(LESSON)).collect()
    assert plain_scores(odd_rows) == sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def prose(seed, n):
    """Text of n words from a small vocabulary."""
    chance, known = random.Random(seed), words(0, 60)
    return " ".join(chance.choice(known) for _ in range(n))


def test_texts_like_the_lessons_are_likelier(make_docs):
    strange = " ".join(w[::-1] for w in prose(3, 300).split())
    rows = [*((k, prose(k, 300)) for k in range(1, 80)), (400, strange)]
    got = {r.doc_id: r for r in score_likelihood(make_docs(rows), F.expr(LESSON)).collect()}
    assert min(r.score for i, r in got.items() if i != 400) > got[400].score * 0.6


class PlainTree:
    """The likelihood of a letter after a context, from its definition."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            padded = bytes(LONGEST) + text
            for k, size in product(range(LONGEST, len(padded)), range(LONGEST + 1)):
                self.after[padded[k - size:k]][padded[k]] += 1

    @cache
    def chances(self, context):
        if context is None:
            return [1 / 256] * 256
        lower, counts = self.chances(context[1:] if context else None), self.after.get(context)
        if not counts:
            return lower
        total = sum(counts.values())
        spare = DISCOUNT * len(counts) / total
        own = [max(counts[x] - DISCOUNT, 0) / total + spare * lower[x] for x in range(256)]
        divergence = sum(p * math.log(p / q) for p, q in zip(own, lower, strict=True))
        return own if total * divergence > len(counts) * math.log(total) / 2 else lower

    def score(self, text):
        padded = bytes(LONGEST) + text
        return sum(math.log10(self.chances(padded[k - LONGEST:k])[padded[k]]) for k in range(LONGEST, len(padded)))


@pytest.mark.parametrize("share", [1e-7, 1e-3])
def test_equals_a_plain_suffix_tree(make_docs, monkeypatch, share):
    monkeypatch.setattr(text_likelihood, "LEAST_LETTERS", share)  # the greater share makes most letters take the join
    rows = [(k, prose(k, 40) + " é"[:k % 3]) for k in range(1, 40)]
    texts = {k: " ".join([*text.split(), END]).encode() for k, text in rows}
    tree = PlainTree([text for k, text in texts.items() if k % 4])
    assert all(sum(tree.chances(texts[k][:LONGEST])) == pytest.approx(1) for k in texts)
    got = score_likelihood(make_docs(rows), F.expr(LESSON)).collect()
    assert {r.doc_id: r.score for r in got} == {k: pytest.approx(tree.score(text)) for k, text in texts.items()}


def test_without_lessons_all_letters_are_alike(make_docs):
    got = score_likelihood(make_docs([(4, "ab"), (8, None)]), F.expr(LESSON)).orderBy("doc_id").collect()
    assert [r.score for r in got] == pytest.approx([-4 * math.log10(256), -math.log10(256)])
    assert [(r.n_known, r.train_tokens, r.base_score) for r in got] == [(0, 0, 0), (0, 0, 0)]
    assert score_likelihood(make_docs([]), F.expr(LESSON)).collect() == []
