"""Distances and typical terms of sources against plain whole-number counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cartwright.llm import source_divergence as module
from cartwright.llm.source_divergence import source_divergence

_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_audit(rows):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 30]
        sources = [s for where, s in counts if where == lang]

        def rates(names, kept=kept, lang=lang):
            total = {t: sum(counts[lang, s][t] for s in names) for t in kept}
            return {t: 1 + 1_000_000_000 * (n + 5) // (sum(total.values()) + 5 * len(kept)) for t, n in total.items()}

        rate, usual = {s: rates([s]) for s in sources}, rates(sources)
        for one in sources:
            apart = [(-sum(abs(rate[one][t] - rate[s][t]) for t in kept), s.encode()) for s in sources if s != one]
            above = [(usual[t] - rate[one][t], t.encode()) for t in kept if counts[lang, one][t] and rate[one][t] > usual[t]]
            for part, items in (("pair", sorted(apart)), ("term", sorted(above)[:50])):
                out += [(lang, one, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(out)


def _rows():
    """Three languages; one source holds a third of all rows, one has no terms, one language keeps none."""
    chance = random.Random(3)
    terms = ["The", "the", "école", "Łódź", "漢字", "a", "b", "x1y", "It's", *(f"{a}{b}" for a in "klmnop" for b in "qrstuvwxyz")]
    rows = []
    for k in range(400):
        source = "big" if k % 3 == 0 else chance.choice(["s1", "s2", "S1", None, "é"])
        rows.append((chance.choice(["en", "de"]), source, " ".join(chance.choices(terms[:30 if source == "s1" else 69], k=40))))
    return [*rows, ("en", "silent", None), ("en", "digits", "12 34"), ("xx", "s1", "few words"), ("xx", "s2", ""), (None, None, None)]


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "lang string, source string, text string, n int, rank int, term string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_audit(rows)


def test_without_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
