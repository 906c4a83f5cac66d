"""Source targets against step-by-step sharing; shards of equal bytes that keep copies together."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cartwright.llm.mixing import mix_sources, take_mix
from cartwright.llm.sharding import shard_documents
from .texts import words


def shared(sizes, weights, share, most):
    """Share by weight, cut what is above its limit, share the excess again until none is."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, rest = {}, share * sum(sizes.values())
    free = set(names)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: rest * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
        rest -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.fixture(scope="module")
def rows(odd_rows):
    text = words(2, 3000)
    out = [(100 + i, " ".join(text[i:i + 5 + i % 40]), ["big", "mid", "small", None][min(3, i % 13)]) for i in range(1500)]
    return out + [(i, t, "odd") for i, t in odd_rows]


def test_mix_meets_targets_and_repeats(make_docs, rows):
    docs = make_docs(rows)
    got = mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.source_size
    assert len(got) == len(rows)
    assert {s: pytest.approx(t) for s, t in shared(sizes, (5, 2, 1), 1.5, 2).items()} == target
    for source in sizes:
        largest = max(r["size"] for r in got if r.source == source)
        assert abs(taken[source] - target[source]) <= largest
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    more = {(r.doc_id, r["size"]): r.copies for r in mix_sources(docs, share=1.8).collect()}
    assert all(more[r.doc_id, r["size"]] >= r.copies for r in got)


def test_shards_are_even_and_keep_copies_together(make_docs, rows):
    rows = [r for r in rows if len(r[1] or "") < 1000] + [(5000 + i, "the same text", f"s{i % 3}") for i in range(30)]
    got = shard_documents(make_docs(rows), 6).collect()
    assert sorted(r["size"] for r in got) == sorted(len((r[1] or "").encode()) + 1 for r in rows)
    total, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        total[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        where[r.text_crc32, r["size"]].add(r.shard)
    assert sorted(total) == list(range(6)) and max(total.values()) <= 1.05 * min(total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())


def test_empty_tables(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    assert take_mix(make_docs([])).count() == 0
    assert shard_documents(make_docs([]), 4).count() == 0
