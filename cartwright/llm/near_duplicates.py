"""Near-duplicate documents: MinHash banding, verification on full sets, components.

1. Each text becomes the set of its distinct shingles (runs of ``words`` words), and the
   set a signature: its minima under many universal hash functions.
2. Texts with equal sets form a class, and only one of them goes on.
3. Signatures are cut into bands. Documents that agree in a whole band are candidates.
4. Candidates that hang together are compared in tasks of bounded size, first by their
   signatures, then by their full sets.
5. The confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.blocks import TASK, comparison_tasks
from cartwright.llm.components import connected_components
from cartwright.llm.storage import land

#: Bands of this many minima. A pair shares no band once in 100,000 times at a similarity of 0.85, 4 times in 10,000 at 0.8.
BANDS, ROWS = 20, 5
#: Pairs whose signatures agree in a smaller share of the minima are not compared in full.
#: That is five standard deviations below a true similarity of 0.8.
LEAST_AGREEMENT = 0.6
#: Shingles held by one comparison task.
TASK_SHINGLES = 1_000_000


class _WordHashes(dict):
    """64-bit hash of each word, kept while the worker sees the same vocabulary."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Letters A-Z are lower-cased; words are separated by the six ASCII white-space
    characters. A text of fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    n = len(found) - size + 1
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[k:k + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    factors = random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors[:, None], random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]


def _minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Minima of the set under each function x -> factor * x + shift (mod 2**32)."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(factors * short[i:i + 4096] + shifts).min(axis=1) for i in range(0, len(short), 4096)]
    return np.minimum.reduce(parts)


def _signatures(words: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("minima", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = _hash_functions()
        for batch in batches:
            sizes, keys, minima, bands = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), minima.append(None), bands.append([])
                    continue
                least = _minima(shingles, factors, shifts)
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                minima.append(least.tobytes())
                bands.append([xxhash.xxh3_64_intdigest(band.tobytes(), k) - 2**63
                              for k, band in enumerate(least.reshape(BANDS, ROWS))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, f.type) for x, f in zip(
                (sizes, keys, minima, bands), list(schema)[1:], strict=True))], schema=schema)
    return run


def _link_members(words: int, percent: int):
    """Links that join the members of each cluster in one task.

    A member that already belongs to the component of its cluster's first member is not
    compared again: two members are left uncompared only if both are in that component,
    so the components are those of all links, without writing every link out.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
        ids, clusters = table["id"].to_numpy(), table["cluster"].to_numpy()
        minima = np.frombuffer(b"".join(table["minima"].to_pylist()), np.uint32).reshape(len(ids), -1)
        sets = [shingle_set(text.as_py(), words) for text in table["text"]]
        sizes = np.array([len(s) for s in sets])
        label, links = np.arange(len(ids)), []
        starts = np.flatnonzero(np.r_[True, clusters[1:] != clusters[:-1]]) if len(ids) else []
        for first, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            here = slice(first, end)
            for one in range(first, end):
                if one > first and label[one] == label[first]:
                    continue
                agree = (minima[here] == minima[one]).mean(axis=1) >= LEAST_AGREEMENT
                near = 100 * np.minimum(sizes[here], sizes[one]) >= percent * np.maximum(sizes[here], sizes[one])
                others = first + np.flatnonzero(agree & near & (label[here] != label[one]))
                if not len(others):
                    continue
                members = np.concatenate([sets[k] for k in others])
                place = np.minimum(np.searchsorted(sets[one], members), sizes[one] - 1)
                common = np.add.reduceat((sets[one][place] == members).astype(np.int64),
                                         np.r_[0, np.cumsum(sizes[others])[:-1]])
                linked = others[100 * common >= percent * (sizes[one] + sizes[others] - common)]
                for other in linked:
                    if label[other] != label[one]:
                        label[here][label[here] == label[other]] = label[one]
                        links.append((ids[one], ids[other]))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})
    return run


def _links_of_repeated_ids(known: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between an id that several texts share and the classes of these texts."""
    several = (known.groupBy("id").agg(F.min(F.xxhash64("set_key")).alias("least"), F.max(F.xxhash64("set_key")).alias("most"))
               .where("least < most").select("id"))
    return (known.join(several, "id", "left_semi").select(F.col("id").alias("a"), "set_key")
            .join(classes.select("set_key", F.col("id").alias("b")), "set_key").select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 85, words: int = 5) -> DataFrame:
    """Group near-duplicate texts: one row per input row.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their sets of
    ``words``-word shingles. Returns the id, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links, its own included) and ``kept`` (whether
    that is its own id).

    Ids are long. Texts that are null or hold no words have no shingles and link with
    nothing. Rows that share an id count as one document with several texts. A row whose
    id is null is linked with nothing: its ``component_id`` is null, and it is kept.
    Other columns are ignored. ``percent`` should be 80 or more: the bands are set for that.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = land(texts.mapInArrow(
        _signatures(words), "id long, n_shingles long, set_key binary, minima binary, bands array<long>"), "signatures")
    known = signed.where("id IS NOT NULL AND set_key IS NOT NULL")
    classes = land(known.groupBy("set_key").agg(F.min("id").alias("id")), "text_classes")

    # One member of each class goes on; with repeated ids there may be several texts for an id.
    chosen = known.join(classes, ["id", "set_key"], "left_semi").dropDuplicates(["id", "set_key"])
    banded = land(chosen.select("id", F.explode("bands").alias("band")), "bands")
    shared = land(banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                  .where("hub < last").select("band", "hub"), "shared_bands")
    candidates = connected_components(banded.join(shared, "band").select("id", "hub"))
    clusters = land(candidates.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "clusters")

    members = (chosen.join(clusters, "id").select("id", "cluster", "n_shingles", "minima", "set_key"))
    dealt = land(comparison_tasks(members, "cluster", "id", "n_shingles", TASK_SHINGLES), "comparisons")
    wanted = land(texts.join(clusters.select("id"), "id", "left_semi"), "candidate_texts")
    links = (dealt.join(wanted, "id").groupBy(*TASK)
             .applyInArrow(_link_members(words, percent), "a long, b long"))
    joined = connected_components(links.unionByName(_links_of_repeated_ids(known, classes)))

    named = land(classes.join(joined, classes["id"] == joined["node"], "left")
                 .select("set_key", F.coalesce("component", "id").alias("component")), "class_components")
    return (signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
