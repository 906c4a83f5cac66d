"""Periodic runs in the words of a text: stretches that repeat the same words again and again.

Every run consists of copies of a Lyndon word: a word smaller than all of its own endings,
under one of two opposite orders of the letters. The search has three steps.

1. The first phase of Baier's suffix sorting groups all suffixes by their longest Lyndon
   prefix. It is done for both orders; letters are whole words here.
2. Suffixes of one group that follow each other at the distance of that prefix are copies
   of the root of a run.
3. The copies are extended on both sides as far as the words agree.

Only runs of ``COPIES`` periods or more are wanted. Each word of such a run occurs that
often in it, so texts are first cut at words that occur less often. What remains of
ordinary text is little or nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and at least this many times its smallest period.
LEAST_WORDS, COPIES = 6, 4
#: Words worked on at once, if no single text has more.
PIECE = 1 << 20


def lyndon_groups(letters: list[int], order: list[int]) -> tuple[list[int], list[int]]:
    """Group and length of the longest Lyndon word that begins at each place.

    ``order`` lists the letters from the smallest to the greatest; the end of the text is
    smaller than all. Places have the same group if and only if their Lyndon words are equal.

    Groups are taken from the greatest to the smallest. Each member extends the nearest
    place before it that is in a smaller group; places that are extended by equally many
    members leave their group for a new one right above it. Each place is taken once and
    extends one other at most, so the time is proportional to the text.
    """
    n = len(letters)
    places: dict[int, list[int]] = {letter: [] for letter in order}
    for place, letter in enumerate(letters):
        places[letter].append(place)
    members = list(places.values())
    number = {letter: k for k, letter in enumerate(order)}
    group, length = [number[letter] for letter in letters], [1] * n
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    above[-1] = -1
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))  # neighbours among the places not yet taken
    current = len(members) - 1
    while current >= 0:
        here = [place for place in members[current] if group[place] == current]
        members[current] = []
        extended: dict[int, int] = {}
        for place in here:
            before, after = left[place], right[place]
            if after < n:
                left[after] = before
            if before >= 0:
                right[before] = after
                extended[before] = extended.get(before, 0) + 1
        if extended:
            size = length[here[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for place, times in extended.items():
                moved.setdefault((times, group[place]), []).append(place)
            for (times, old), found in sorted(moved.items(), reverse=True):
                new = len(members)
                members.append(found)
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
                for place in found:
                    group[place] = new
                    length[place] += times * size
        current = below[current]
    return group, length


def _agreement(letters: np.ndarray, one: int, other: int) -> int:
    """Number of letters from ``one`` on that equal those from ``other`` on; ``other`` is the greater."""
    total, size = 0, 64
    while other + total < len(letters):
        ahead = letters[other + total:other + total + size]
        differs = np.flatnonzero(letters[one + total:one + total + len(ahead)] != ahead)
        if len(differs):
            return total + int(differs[0])
        total, size = total + len(ahead), size * 2
    return total


def find_runs(letters: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs of at least ``COPIES`` periods and ``LEAST_WORDS`` letters."""
    found, last = set(), len(letters) - 1
    order = sorted(set(letters.tolist()))
    for direction in (order, order[::-1]):
        group, length = (np.array(x, np.int64) for x in lyndon_groups(letters.tolist(), direction))
        place = np.arange(len(letters))
        after, before = place + length, place - length
        repeated = (after <= last) & (group[np.minimum(after, last)] == group)
        # Whichever place a run begins at, it holds COPIES - 1 whole copies of its root.
        root = repeated & ~((before >= 0) & (group[np.maximum(before, 0)] == group))
        for k in range(1, COPIES - 2):
            root &= repeated[np.minimum(place + k * length, last)]
        for start in np.flatnonzero(root).tolist():
            period = int(length[start])
            end = start + period + _agreement(letters, start, start + period)
            start -= _agreement(letters[::-1], last - start - period + 1, last - start + 1)
            if end - start >= max(LEAST_WORDS, COPIES * period):
                found.add((start, end - start, period))
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _repetitive(letters: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that can be part of a run, and the number of the stretch of text that each is in.

    Stretches are cut at letters that occur less than ``COPIES`` times in them, until no such letter is left.
    """
    place, stretch = np.arange(len(letters)), texts
    while True:
        _, kind, counts = np.unique(stretch * (letters.max(initial=0) + 1) + letters[place], return_inverse=True, return_counts=True)
        kept = counts[kind] >= COPIES
        place, stretch = place[kept], stretch[kept]
        new = np.r_[True, (np.diff(place) > 1) | (np.diff(stretch) > 0)][:len(place)]
        stretch = np.cumsum(new) - 1
        long = np.bincount(stretch)[stretch] >= LEAST_WORDS if len(place) else np.zeros(0, bool)
        if kept.all() and long.all():
            return place, stretch
        place, stretch = place[long], stretch[long]


def _runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    letters = np.fromiter((numbers.setdefault(word, len(numbers)) for words in texts for word in words), np.int64, sizes.sum())
    place, stretch = _repetitive(letters, np.repeat(np.arange(len(texts)), sizes))
    if not len(place):
        return [np.empty((0, 3), np.int64)] * len(texts)
    # All stretches are searched as one text. Each is followed by a letter that occurs nowhere else and is smaller than all.
    ends = np.flatnonzero(np.r_[np.diff(stretch) > 0, True]) + 1
    joined = np.insert(letters[place], ends, -1 - np.arange(len(ends)))
    origin = np.insert(place, ends, -1)
    runs = find_runs(joined)
    runs[:, 0] = origin[runs[:, 0]]
    starts = np.r_[0, np.cumsum(sizes)]
    cut = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cut, cut[1:], starts, strict=False)]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for those that a run repeats."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def done(first: int, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = _runs_of_texts(texts)
        every = np.concatenate(runs)
        rows = pa.StructArray.from_arrays([pa.array(column) for column in every.T], fields=list(kind.value_type))
        offsets = pa.array(np.r_[0, np.cumsum([len(r) for r in runs])], pa.int32())
        collapsed = pa.array([_without_repeats(w, r) for w, r in zip(texts, runs, strict=True)], pa.binary())
        return pa.RecordBatch.from_arrays([ids.slice(first, len(texts)), pa.ListArray.from_arrays(offsets, rows).cast(kind),
                                           collapsed.cast(pa.string())], ["id", "runs", "collapsed"])

    for batch in batches:
        ids, held, size, first = batch.column(0), [], 0, 0
        for text in batch.column(1).cast(pa.binary()):
            held.append((text.as_py() or b"").split())
            size += len(held[-1])
            if size > PIECE:
                yield done(first, held)
                held, size, first = [], 0, first + len(held)
        if held:
            yield done(first, held)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text without their repeats; one row per input row.

    Words are split at ASCII white space and numbered from 0. A run is a stretch of words with
    smallest period q (words q apart are the same) that no neighbouring word extends, and has at
    least ``LEAST_WORDS`` words and ``COPIES`` periods. Returns the id, ``runs`` (``start``,
    ``length`` and ``period`` of each, by start and period) and ``collapsed``: the words that no
    run holds after its first period, joined by single spaces.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Repeated rows are treated
    alike, a null id is kept. Other columns are ignored; texts are read whole.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _collapse, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
