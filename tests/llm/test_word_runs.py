"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

from cartwright.llm.word_runs import collapse_runs, lyndon_groups


def runs_by_period(words):
    """All runs as (start, length, period), by start and period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[place:end + period]
            smallest = next(q for q in range(1, len(run) + 1) if run[q:] == run[:-q])
            if len(run) >= max(6, 4 * period) and smallest == period:
                found.append((place, len(run), period))
            place = max(end, place) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in repeated)


def repetitive_text(chance):
    """Blocks of few different words, most of them repeated; made up for the test."""
    words = []
    for _ in range(chance.randrange(7)):
        block = [chance.choice("aBbé") for _ in range(chance.randrange(1, 6))]
        words += (block * 9)[:chance.randrange(9 * len(block))]
    return words


def test_runs_and_collapsed_texts_equal_those_of_a_full_search(make_docs):
    chance = random.Random(4)
    texts = {k: repetitive_text(chance) for k in range(400)}
    got = collapse_runs(make_docs([(k, "\t ".join(w)) for k, w in texts.items()])).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = runs_by_period(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == collapsed(texts[row.doc_id], expected)


def test_lyndon_words_equal_those_of_their_definition():
    chance = random.Random(5)
    for _ in range(200):
        text = [chance.randrange(3) for _ in range(chance.randrange(1, 20))]
        for order in ([0, 1, 2], [2, 1, 0]):
            rank = [order.index(x) for x in text]
            group, length = lyndon_groups(text, order)
            longest = [max(e - k for e in range(k + 1, len(text) + 1) if all(rank[k:e] < rank[m:e] for m in range(k + 1, e)))
                       for k in range(len(text))]
            assert length == longest
            words = [tuple(text[k:k + n]) for k, n in enumerate(longest)]
            assert len(set(zip(group, words, strict=True))) == len(set(group)) == len(set(words))


def test_odd_texts(make_docs, odd_rows):
    long = "x y z " * 200_000
    got = collapse_runs(make_docs([*odd_rows, (9, long)])).collect()
    assert len(got) == len(odd_rows) + 1
    by_id = {r.doc_id: r for r in got}
    assert [by_id[k].collapsed for k in (1, 2, 3, None)] == ["", "", "", "one two"]
    assert [tuple(r) for r in by_id[9].runs] == [(0, 600_000, 3)] and by_id[9].collapsed == "x y z"
    assert collapse_runs(make_docs([])).collect() == []
