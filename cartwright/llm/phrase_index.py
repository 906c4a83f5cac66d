"""A positional inverted index of a corpus, and the search for phrases of test items in it.

The index is divided by documents: each segment holds the postings of some neighbouring
documents, for every term the sorted places at which it stands. A phrase is looked up in
each segment on its own. The places of its rarest term give the candidate beginnings; the
lists of its other terms, moved by their distance in the phrase, are intersected with
these from the rarest to the most frequent. No term's postings ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.storage import land

#: Words held by a segment (a longer document has one to itself).
SEGMENT_WORDS = 500_000
#: Segments that a task holds in memory while it writes or reads them.
SEGMENTS_AT_ONCE = 4
#: Words of test items searched for together.
ITEM_BLOCK_WORDS = 500_000
#: Candidate beginnings of phrases compared together (a phrase of frequent words has many).
CANDIDATES_AT_ONCE = 1_000_000

#: Letters A-Z become a-z; ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32
                    for b in range(256))

#: More than the places of a segment.
_SPAN = 1 << 32

_SEGMENT = pa.schema([("segment", pa.int64()), ("ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
                      ("terms", pa.binary()), ("term_starts", pa.list_(pa.int32())),
                      ("places", pa.list_(pa.int32()))])
SEGMENT_COLUMNS = ("segment long, ids array<long>, doc_starts array<long>, terms binary, "
                   "term_starts array<int>, places array<int>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class _Numbers(dict):
    """Numbers the terms of a segment in the order in which they come."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _segment(number: int, ids: list, starts: list[int], codes: list[np.ndarray], terms: dict[bytes, int]) -> pa.RecordBatch:
    joined = np.concatenate([*codes, np.empty(0, np.int32)])
    counts = np.bincount(joined, minlength=len(terms))
    values = [[number], [ids], [starts], [b" ".join(terms)], [np.r_[0, np.cumsum(counts)].astype(np.int32)],
              [np.argsort(joined, kind="stable").astype(np.int32)]]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, _SEGMENT, strict=True)], schema=_SEGMENT)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, starts, codes, terms, number = [], [0], [], _Numbers(), None
    for batch in batches:
        for row, doc, text in zip(*(batch.column(k) for k in range(3)), strict=True):
            number = row.as_py() if number is None else number
            words = words_of(text.as_py())
            codes.append(np.fromiter(map(terms.__getitem__, words), np.int32, len(words)))
            ids.append(doc.as_py()), starts.append(starts[-1] + len(words))
            if starts[-1] >= SEGMENT_WORDS:
                yield _segment(number, ids, starts, codes, terms)
                ids, starts, codes, terms, number = [], [0], [], _Numbers(), None
    if ids:
        yield _segment(number, ids, starts, codes, terms)


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the positional index of all whole texts; returns its segments.

    A segment has the ids of its documents, the place of each one's first word, its terms
    (separated by spaces) and for each term a part of ``places``. Ids are long.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text"))
    return land(rows.mapInArrow(_build, SEGMENT_COLUMNS), "phrase_index", SEGMENTS_AT_ONCE)


def _blocks_of_items(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Items dealt into blocks of a bounded number of words."""
    kept = items.select(F.col(id_column).cast("long").alias("item"), F.col(text_column).alias("words")).where(
        "item IS NOT NULL AND words IS NOT NULL")
    blocks = int((kept.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // (5 * ITEM_BLOCK_WORDS) + 1)
    return (kept.groupBy(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(F.struct("item", "words")).alias("items")).select("items"))


def _phrases(items: list[dict], window: int) -> tuple[dict[bytes, int], dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Terms of the items, and by length their phrases as term numbers with the item of each."""
    terms: dict[bytes, int] = {}
    by_length: dict[int, tuple[list, list]] = {}
    for item in items:
        codes = [terms.setdefault(w, len(terms)) for w in words_of(item["words"])]
        if codes:
            length = min(window, len(codes))
            phrases, owners = by_length.setdefault(length, ([], []))
            phrases += [codes[i:i + length] for i in range(len(codes) - length + 1)]
            owners += [item["item"]] * (len(codes) - length + 1)
    return terms, {n: (np.array(p), np.array(o, np.int64)) for n, (p, o) in by_length.items()}


def find_phrases(phrases: np.ndarray, term_starts: np.ndarray, term_counts: np.ndarray, places: np.ndarray,
                 slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of phrases (rows of term numbers, -1: not in the segment).

    Returns the phrase number, first and last place of each. Every word may stand up to
    ``slop`` words from its place relative to the phrase's rarest word.
    """
    counts = np.where(phrases < 0, 0, term_counts[phrases])
    alive = np.flatnonzero(counts.min(axis=1) > 0)
    order = np.argsort(counts[alive], axis=1, kind="stable")  # offsets in the phrase, rarest term first
    # Within a term the places rise, so (term, place) pairs are in order and can be searched.
    keys = np.repeat(np.arange(len(term_counts)), term_counts) * _SPAN + places
    candidates = np.cumsum(term_counts[phrases[alive, order[:, 0]]])
    parts = np.split(np.arange(len(alive)), np.flatnonzero(np.diff(candidates // CANDIDATES_AT_ONCE)) + 1)
    found = [_intersect(phrases[alive[p]], order[p], term_starts, term_counts, places, keys, slop) for p in parts]
    which, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
    return alive[which + np.repeat([p[0] if len(p) else 0 for p in parts], [len(f[0]) for f in found])], first, last


def _intersect(phrases: np.ndarray, order: np.ndarray, term_starts: np.ndarray, term_counts: np.ndarray,
               places: np.ndarray, keys: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`find_phrases`, for phrases of known terms with their offsets in ``order``, all compared at once."""
    rarest = phrases[np.arange(len(phrases)), order[:, 0]]
    lengths = term_counts[rarest]
    which = np.repeat(np.arange(len(phrases)), lengths)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    begin = places[np.repeat(term_starts[rarest], lengths) + inside].astype(np.int64) - order[which, 0]
    first = last = begin + order[which, 0]
    for k in range(1, phrases.shape[1]):
        wanted = phrases[which, order[which, k]] * _SPAN + begin + order[which, k]
        at = np.searchsorted(keys, wanted - slop)
        found = at < len(keys)
        found[found] = keys[at[found]] <= wanted[found] + slop
        which, begin, first, last, at = (x[found] for x in (which, begin, first, last, at))
        place = keys[at] % _SPAN
        first, last = np.minimum(first, place), np.maximum(last, place)
    return which, first, last


def _search(window: int, slop: int):
    match = pa.struct([("item", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = known = None
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                if row["items"] != items:
                    items = row["items"]
                    known = _phrases(items.as_py(), window)
                doc_starts, starts, places = (row[c].values.to_numpy() for c in ("doc_starts", "term_starts", "places"))
                here = {term: n for n, term in enumerate(row["terms"].as_py().split()) if term in known[0]}
                numbers = np.array([here.get(term, -1) for term in known[0]], np.int64)
                matches: dict[int, list] = {}
                for phrases, owners in known[1].values():
                    which, first, last = find_phrases(numbers[phrases], starts, np.diff(starts), places, slop)
                    doc = np.searchsorted(doc_starts, first, side="right") - 1
                    one = last < doc_starts[doc + 1]
                    for d, item, a, b in zip(doc[one].tolist(), owners[which[one]].tolist(), first[one].tolist(),
                                             last[one].tolist(), strict=True):
                        matches.setdefault(d, []).append((item, a - int(doc_starts[d]), b - int(doc_starts[d])))
                found = [[dict(zip(("item", "first", "last"), m, strict=True)) for m in _joined(v)] for v in matches.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["segment"].as_py()] * len(matches), pa.int64()), pa.array(list(matches), pa.int64()),
                     pa.array(found, pa.list_(match))], ["segment", "doc", "matches"])
    return run


def _joined(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Overlapping or touching matches of the same item become one."""
    out: list[tuple[int, int, int]] = []
    for item, first, last in sorted(matches):
        if out and out[-1][0] == item and first <= out[-1][2] + 1:
            out[-1] = (item, out[-1][1], max(last, out[-1][2]))
        else:
            out.append((item, first, last))
    return out


def search_index(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, item_id_column: str = "item_id",
                 item_text_column: str = "text") -> DataFrame:
    """Where the index's documents repeat ``window`` consecutive words of an item.

    Returns for every document ``id``, ``n_words`` and ``matches``: the item and the first
    and last word of each passage, counted from 0. An item of fewer words is searched as a
    whole; one without an id or words is ignored. With ``slop`` above 0 proximity matches
    count too: the words may stand that far from their places.

    Each block of items is searched for in each segment; the items are the stated query
    set, and a segment's own postings decide how much work a phrase makes.
    """
    blocks = _blocks_of_items(items, item_id_column, item_text_column)
    found = (index.crossJoin(blocks).mapInArrow(
        _search(window, slop), "segment long, doc long, matches array<struct<item:long,first:long,last:long>>")
        .groupBy("segment", "doc").agg(F.flatten(F.collect_list("matches")).alias("matches")))
    docs = index.select("segment", F.posexplode(F.arrays_zip("ids", "doc_starts", F.expr(
        "slice(doc_starts, 2, size(ids))").alias("doc_ends"))).alias("doc", "_doc")).select(
        "segment", F.col("doc").cast("long").alias("doc"), F.col("_doc.ids").alias("id"),
        (F.col("_doc.doc_ends") - F.col("_doc.doc_starts")).alias("n_words"))
    none = F.array().cast("array<struct<item:long,first:long,last:long>>")
    return (docs.join(land(found, "phrase_matches"), ["segment", "doc"], "left")
            .where("n_words IS NOT NULL").select("id", "n_words", F.coalesce("matches", none).alias("matches")))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                      text_column: str = "text", item_id_column: str = "item_id",
                      item_text_column: str = "text") -> DataFrame:
    """How much of each document repeats benchmark items: one row per input row.

    Returns the id, ``n_words``, ``n_hit`` (words inside any occurrence of a window of an
    item), and ``items`` (sorted ids of the items found). Null and empty texts have no
    words. Repeated rows are judged alike and null ids kept. Other columns are ignored.
    """
    found = search_index(build_index(docs, id_column, text_column), items, window,
                         item_id_column=item_id_column, item_text_column=item_text_column)
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["first"], m["last"])))
    start = F.struct(F.lit(0).cast("long").alias("next"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done["next"], span["last"] + 1).alias("next"),
        (done["hit"] + F.greatest(F.lit(0), span["last"] + 1 - F.greatest(done["next"], span["first"]))).alias("hit")))
    return found.select(F.col("id").alias(id_column), "n_words", covered["hit"].alias("n_hit"),
                        F.array_sort(F.array_distinct("matches.item")).alias("items"))
