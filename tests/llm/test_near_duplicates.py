"""Components, near-duplicate groups and comparison tasks against brute force."""

from __future__ import annotations

import random
from itertools import combinations

from cartwright.llm import near_duplicates as nd
from cartwright.llm.components import connected_components
from .texts import words


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    frame = spark.createDataFrame([*links, (None, 3), (300, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    assert got == smallest_reachable({n for link in links for n in link}, links)
    assert connected_components(frame.limit(0)).count() == 0


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_groups_equal_brute_force(spark, make_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(nd, "TASK_SHINGLES", 2000)  # so that a group is compared in blocks
    r, rows = random.Random(3), []
    for group in range(6):
        base = words(group + 10, 120)
        for _ in range(14):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = "changed" + str(r.random())[2:6]
            rows.append((1000 - len(rows), " ".join(copy)))
    rows += odd_rows
    got = [(x.doc_id, x.n_shingles, x.component_id, x.kept) for x in nd.near_duplicates(make_docs(rows)).collect()]
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    group = smallest_reachable({i for i, _ in sets}, links)
    expected = [(i, len(shingles(t)), group.get(i), i is None or group[i] == i) for i, t in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(make_docs):
    assert nd.near_duplicates(make_docs([])).count() == 0
