"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the space again and again along random directions. Vectors near a cut go
to both sides, as many as it takes for a pair at the link distance to stay together in
most trees, however deep they are. Groups too dense to be cut that way stay whole.
Vectors are compared within leaves only; each pair is checked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.blocks import TASK, comparison_tasks
from cartwright.llm.components import connected_components
from cartwright.llm.storage import land

#: Vectors from which the trees' medians are taken, at most.
SAMPLE_ROWS = 20_000
#: Number of trees, and how often one of them may part a pair at the link distance.
TREES, PARTED = 6, 0.5
#: Directions tried for a cut; comparisons left by a cut that is taken at once, and by one that is still worth it.
DIRECTIONS, GOOD_CUT, LEAST_CUT = 8, 0.7, 0.85
#: Vectors for which a leaf is meant, and that a task compares at once.
LEAF_ROWS, TASK_ROWS = 600, 5000
#: Rows of a leaf compared with all others at once.
PIECE = 500

#: Direction and the two bounds of the overlap of each inner node, the children of k being 2k+1 and 2k+2.
Tree = dict[int, tuple[np.ndarray, float, float]]


def _best_cut(vectors: np.ndarray, distance: float, parted: float, random: np.random.Generator):
    """A direction and an overlap that part at most a share ``parted`` of the pairs at ``distance``; None if all go both ways.

    Along a random direction the ends of such a pair lie a normal variable times
    ``distance`` apart, and their middles are spread a little less than the vectors.
    """
    best, least = None, LEAST_CUT
    for _ in range(DIRECTIONS):
        direction = random.standard_normal(vectors.shape[1])
        along = vectors @ direction
        shrink = math.sqrt(max(0.0, 1 - distance**2 / 4 / max(along.var(), 1e-12)))
        reach = np.abs(random.standard_normal((max(1, 400 // len(along)), len(along)))) * distance / 2
        for at in np.quantile(along, [0.5, 0.25, 0.75]):
            overlap = max(0.0, np.quantile(reach - shrink * np.abs(along - at), 1 - parted))
            work = np.mean(along <= at + overlap) ** 2 + np.mean(along >= at - overlap) ** 2
            if work < least:
                best, least = (direction, at - overlap, at + overlap), work
            if least <= GOOD_CUT:
                return best
    return best


def grow_tree(vectors: np.ndarray, leaf_rows: float, distance: float, random: np.random.Generator) -> Tree:
    """Cut a sample of vectors until its parts have ``leaf_rows`` or can't be cut without parting close pairs."""
    tree: Tree = {}
    depth = 2 + math.ceil(1.3 * math.log2(max(1.0, len(vectors) / leaf_rows)))
    waiting = [(0, 0, np.arange(len(vectors)))]
    while waiting:
        node, level, mine = waiting.pop()
        if len(mine) > leaf_rows and level < depth and (cut := _best_cut(vectors[mine], distance, PARTED / depth, random)):
            tree[node] = cut
            along = vectors[mine] @ cut[0]
            waiting += [(2 * node + 1, level + 1, mine[along <= cut[2]]), (2 * node + 2, level + 1, mine[along >= cut[1]])]
    return tree


def leaves_of(vectors: np.ndarray, tree: Tree) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf that vectors fall into, with their row numbers."""
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        node, mine = waiting.pop()
        if node not in tree:
            yield node, mine
        elif len(mine):
            direction, low, high = tree[node]
            along = vectors[mine] @ direction
            waiting += [(2 * node + 1, mine[along <= high]), (2 * node + 2, mine[along >= low])]


def _unit(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of length 1; shorter ones are filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), sizes.max(initial=1)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _plant(forests):
    """The leaves of each vector; vectors of different lengths have trees of their own and never share one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves: list[list[int]] = [[] for _ in range(batch.num_rows)]
            sizes = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                vectors = _unit(batch.column(2).take(pa.array(rows)))
                first, forest = forests.value[length]
                for number, tree in enumerate(forest, first):
                    for leaf, mine in leaves_of(vectors, tree):
                        for row in rows[mine].tolist():
                            leaves[row].append((number << 40) + leaf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(sorted, leaves), pa.list_(pa.int64()))],
                                             [*batch.schema.names, "leaves"])
    return run


def _earlier_leaves(lists: list[list[int]], leaf: int) -> np.ndarray:
    """Which leaves before ``leaf`` hold each row, for those that hold several rows."""
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    values = np.fromiter((v for x in lists for v in x), np.int64, len(rows))
    rows, values = rows[values < leaf], values[values < leaf]
    _, place, sizes = np.unique(values, return_inverse=True, return_counts=True)
    several = sizes > 1
    held = np.zeros((len(lists), int(several.sum())), np.float32)
    held[rows[several[place]], (np.cumsum(several) - 1)[place[several[place]]]] = 1
    return held


def _link_leaf(least: float):
    """Number of links of each vector, and links that connect what is linked, in one task.

    A pair that shares several leaves counts in the first of them only.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("leaf", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, leaf, own, blocks, copies = (table[c].to_numpy() for c in ("id", "leaf", "_own", "_blocks", "copies"))
        vectors = _unit(table["vector"].combine_chunks())
        out_a, out_b, out_n = [], [], []
        starts = np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1]]) if len(ids) else []
        for first, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            here = vectors[first:end]
            linked = np.vstack([here[at:at + PIECE] @ here.T >= least for at in range(0, len(here), PIECE)])
            np.fill_diagonal(linked, False)
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            held = _earlier_leaves(table["leaves"].take(pa.array(first + some)).to_pylist(), leaf[first])
            block, weight = own[first + some], copies[first + some].astype(np.float64)
            if blocks[first] > 1:  # members of one block meet in all its tasks, and count in one
                ends = {int(table["_first"][first].as_py()), int(table["_second"][first].as_py())}
                counts_here = np.array([{b, (b + 1) % int(blocks[first])} == ends for b in range(int(blocks[first]))])[block]
            for at in range(0, len(some), PIECE):
                piece = slice(at, at + PIECE)
                new = linked[np.ix_(some[piece], some)] & (held[piece] @ held.T == 0)
                if blocks[first] > 1:
                    new &= (block[piece, None] != block) | counts_here[piece, None]
                counted = (new @ weight).astype(np.int64)
                for row in np.flatnonzero(counted).tolist():
                    out_a.append(ids[first + some[at + row]]), out_b.append(None), out_n.append(counted[row])
            left = linked.any(axis=1)
            while left.any():
                seed = int(np.argmax(left))
                reached, edge = np.zeros_like(left), np.zeros_like(left)
                reached[seed] = edge[seed] = True
                while edge.any():
                    edge = linked[edge].any(axis=0) & ~reached
                    reached |= edge
                left &= ~reached
                for row in np.flatnonzero(reached).tolist():
                    out_a.append(ids[first + row]), out_b.append(ids[first + seed]), out_n.append(0)
        return pa.table({"a": pa.array(out_a, pa.int64()), "b": pa.array(out_b, pa.int64()), "n": pa.array(out_n, pa.int64())})
    return run


def similar_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    least_cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``least_cosine``.

    Returns the id, ``n_links`` (other vectors linked to it), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether that is its
    own id), one row per input row. Ids are long.

    The trees are grown on a sample of at most ``SAMPLE_ROWS`` vectors, and every vector
    goes through all of them. Leaves that are too large for a task are compared in blocks.
    Equal vectors go through the forest once.

    Vectors that are null, zero or have a component that is null or not finite link with
    nothing, nor do rows without an id (whose component is null). Vectors are compared with
    those of the same length. A row that repeats another one's id and vector is the same
    vector. Other columns are ignored.
    """
    # Single precision numbers are stored as such, and become doubles where they are compared.
    kind = "array<float>" if table.select(vector_column).dtypes[0][1] == "array<float>" else "array<double>"
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    usable = rows.where("id IS NOT NULL AND vector IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))
    classes = land(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies")),
                   "vector_classes").select("id", "copies", "vector")

    distance, random = math.sqrt(max(0.0, 2 - 2 * least_cosine)), np.random.default_rng(4)
    forests: dict[int, tuple[int, list[Tree]]] = {}  # by length of vector: number of the first tree, and the trees
    planned = 0
    for length, count in classes.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect():
        forest: list[Tree] = [{}]  # few vectors are one leaf
        if count > LEAF_ROWS:
            sample = (classes.where(F.size("vector") == length).orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS)
                      .select("vector").toArrow()["vector"].combine_chunks())
            leaf_rows = max(8.0, LEAF_ROWS * len(sample) / count)
            forest = [grow_tree(_unit(sample), leaf_rows, distance, random) for _ in range(TREES)]
            if not all(forest):
                forest = [{}]  # a tree without a cut compares all vectors, so the others would find nothing more
        forests[length] = planned, forest
        planned += len(forest)
    planted = land(classes.mapInArrow(_plant(table.sparkSession.sparkContext.broadcast(forests)),
                                      f"id long, copies long, vector {kind}, leaves array<long>"), "planted_vectors")
    members = planted.select("*", F.explode("leaves").alias("leaf"), F.lit(1).alias("weight"))
    found = land(comparison_tasks(members, "leaf", "id", "weight", TASK_ROWS).groupBy(*TASK)
                 .applyInArrow(_link_leaf(least_cosine), "a long, b long, n long"), "vector_links")

    counts = found.groupBy("a").agg(F.sum("n").alias("linked"))
    joined = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    named = land(classes.join(counts, classes["id"] == counts["a"], "left")
                 .join(joined, classes["id"] == joined["node"], "left")
                 .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component")), "vector_components")
    usable_vector = F.when(F.col("id").isNotNull(), F.col("vector"))
    return (rows.withColumn("vector", usable_vector).join(named, "vector", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
