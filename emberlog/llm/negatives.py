"""Hard negatives for contrastive training: exact searches for the best vectors within a window of scores, through a tree of split points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

SPLITS = 16
"""Split points of a node of the tree, each with a subtree of the vectors that are closest to it."""

LEVELS = 3
"""The tree has at most this many levels, so at most 4,096 leaves, whatever the number of vectors."""

LEAF = 1000
"""Vectors for which another leaf is worth while. Leaves of very large tables have more."""

BLOCK = 2048
"""Vectors of a leaf that are compared at once with ``QUERIES`` queries."""

QUERIES = 1024


class Tree(NamedTuple):
    """``splits`` holds the split points of each inner node; child ``j`` of node ``i`` is ``i * SPLITS + j`` one level lower, from 1 on.

    ``radius`` is the largest length of a vector. Vectors get one more number that makes all of them as long as that, so that among
    them a larger inner product means a smaller distance. ``nearest`` and ``farthest`` hold the distances from the split points
    of a node (rows) to the vectors of its subtrees (columns); they are empty until all vectors have been assigned.
    """

    levels: int
    radius: float
    splits: dict[int, np.ndarray]
    nearest: dict[int, np.ndarray]
    farthest: dict[int, np.ndarray]


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with the number that makes them ``radius`` long."""
    rest = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def plant(sample: np.ndarray, radius: float, levels: int) -> Tree:
    """A tree with split points from a sample. Each is the candidate farthest from those chosen before."""
    splits, rows = {}, {1: lifted(sample, radius)}
    for _ in range(levels):
        deeper = {}
        for node, own in rows.items():
            picked, gap = [0], distances(own[:SPLITS * 8], own[:1])[:, 0]
            while len(picked) < SPLITS and gap.max() > 1e-6 * radius:
                picked.append(int(gap.argmax()))
                gap = np.minimum(gap, distances(own[:SPLITS * 8], own[picked[-1:]])[:, 0])
            splits[node] = own[picked]
            child = distances(own, splits[node]).argmin(1)
            deeper |= {node * SPLITS + j: own[child == j] for j in range(len(picked))}
        rows = deeper
    return Tree(levels, radius, splits, {}, {})


def assign(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Leaf of each vector, and for each node passed the least and largest distances from its split points to its subtrees."""
    points, leaf, ranges = lifted(vectors, tree.radius), np.ones(len(vectors), np.int64), {}
    for _ in range(tree.levels):
        child = np.zeros(len(points), np.int64)
        for node in np.unique(leaf):
            rows = np.flatnonzero(leaf == node)
            far = distances(points[rows], tree.splits[node])
            child[rows] = nearest = far.argmin(1)
            k = far.shape[1]
            low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
            for j in np.unique(nearest):
                low[:, j], high[:, j] = far[nearest == j].min(0), far[nearest == j].max(0)
            ranges[int(node)] = low, high
        leaf = leaf * SPLITS + child
    return leaf, ranges


def leaves_to_visit(tree: Tree, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, np.ndarray]:
    """For each leaf that may hold vectors whose inner product with a query lies between ``low`` and ``high``, these queries' rows.

    Such vectors lie in a ring around the query. A subtree is left out if the ring misses its range around any of the split points.
    """
    square = (queries**2).sum(1) + tree.radius**2
    slack = 1e-6 * (tree.radius + np.sqrt(square))
    inner = np.sqrt(np.maximum(square - 2 * high, 0)) - slack
    outer = np.where(square >= 2 * low, np.sqrt(np.maximum(square - 2 * low, 0)) + slack, -1)
    points = np.column_stack([queries, np.zeros(len(queries))])
    rows = {1: np.flatnonzero(inner <= outer)}
    for _ in range(tree.levels):
        deeper = {}
        for node, own in rows.items():
            if node not in tree.nearest or not len(own):
                continue
            at = distances(points[own], tree.splits[node])[:, :, None]
            near, far = tree.nearest[node], tree.farthest[node]
            meets = (np.maximum(at - far, near - at) <= outer[own, None, None]) & (at + far >= inner[own, None, None])
            for j in np.flatnonzero(np.isfinite(near[0])):
                deeper[node * SPLITS + int(j)] = own[meets[:, :, j].all(1)]
        rows = deeper
    return {leaf: own for leaf, own in rows.items() if len(own)}


class Index(NamedTuple):
    """A tree, the vectors with their leaves, and the same vectors in blocks."""

    tree: Tree
    vectors: DataFrame
    blocks: DataFrame


def build_index(vectors: DataFrame, sample_rows: int = 10000) -> Index | None:
    """Index all rows of ``vectors`` (``id``, ``label``, ``vector``: doubles, all of one length); None if there are none.

    Split points come from at most ``sample_rows`` rows, chosen by hash. Every vector is assigned to a leaf, and the distance ranges
    are those of all vectors.
    """
    n, square = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    if not n:
        return None
    radius = float(np.sqrt(square))
    levels = min(LEVELS, max(1, int(np.ceil(np.log(n / LEAF) / np.log(SPLITS)))))
    order = F.xxhash64("id", "vector")
    sample = vectors.where(order / F.lit(2.0**64) + 0.5 <= 1.5 * sample_rows / n).orderBy(order, "id").limit(sample_rows).select("vector").toArrow()
    tree = plant(matrix((sample if sample.num_rows else vectors.limit(1).select("vector").toArrow())["vector"].combine_chunks()), radius, levels)
    shared = vectors.sparkSession.sparkContext.broadcast(tuple(tree))

    def place(batches):
        tree, ranges = Tree(*shared.value), {}
        for batch in batches:
            if batch.num_rows:
                leaf, found = assign(tree, matrix(batch.column("vector")))
                for node, (low, high) in found.items():
                    old = ranges.get(node, (low, high))
                    ranges[node] = np.minimum(old[0], low), np.maximum(old[1], high)
                none = pa.nulls(len(leaf), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), none, none], names)
        for node, (low, high) in ranges.items():
            yield pa.RecordBatch.from_pylist([{"leaf": node, "low": low.ravel(), "high": high.ravel()}], pa.schema([
                ("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64())), ("leaf", pa.int64()),
                ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))

    names = ["id", "label", "vector", "leaf", "low", "high"]
    placed = stored(vectors.select("id", "label", "vector").mapInArrow(
        place, "id long, label long, vector array<double>, leaf long, low array<double>, high array<double>"), "placed-vectors")
    # One row per node and pair of its split points: bounded by the tree.
    ranges = placed.where("low is not null").select("leaf", F.posexplode(F.arrays_zip("low", "high")).alias("pair", "r")).groupBy("leaf", "pair").agg(
        F.min("r.low").alias("low"), F.max("r.high").alias("high")).orderBy("leaf", "pair").toPandas()
    for node, own in ranges.groupby("leaf"):
        k = len(tree.splits[node])
        tree.nearest[int(node)], tree.farthest[int(node)] = (own[c].to_numpy().reshape(k, k) for c in ("low", "high"))

    def pack(batches):
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(leaf, prepend=-1)), np.arange(0, len(leaf), BLOCK), [len(leaf)]]))
            for a, z in zip(cuts, cuts[1:]):
                part = batch.slice(a, z - a)
                yield pa.RecordBatch.from_arrays([pa.array([leaf[a]]), *[pa.array([part.column(c).to_numpy().tobytes()]) for c in ("id", "label")],
                                                  pa.array([matrix(part.column("vector")).tobytes()])], ["leaf", "ids", "labels", "vectors"])

    rows = placed.where("low is null").select("leaf", "id", "label", "vector")
    # Ranges of leaf and id split a leaf that holds much of the table.
    blocks = rows.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id").mapInArrow(
        pack, "leaf long, ids binary, labels binary, vectors binary")
    return Index(tree, rows, stored(blocks.select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks"))


def best_in_windows(index: Index, queries: DataFrame, k: int, same_label: bool, own_leaf: bool = False) -> DataFrame:
    """The ``k`` best rows for every window of every query: ``id``, ``window``, ``found``, ``score`` and ``rank``.

    ``queries`` has ``id``, ``label``, ``vector``, ``leaf`` and ``windows``, an array of structs with the ``low`` and ``high`` score allowed.
    Only rows of other ids count, and only those of the same label, or of other labels. Higher scores come first, then smaller ids.
    With ``own_leaf`` just the query's own leaf is searched.
    """
    shared = queries.sparkSession.sparkContext.broadcast(tuple(index.tree))

    def visit(batches):
        tree = Tree(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                ids, labels, leaf = (part.column(c).to_numpy() for c in ("id", "label", "leaf"))
                vectors, windows = matrix(part.column("vector")), part.column("windows")
                row = np.repeat(np.arange(len(ids)), np.diff(np.asarray(windows.offsets)))
                low, high = (windows.flatten().field(c).to_numpy(zero_copy_only=False).astype(float) for c in ("low", "high"))
                place = np.arange(len(row)) - np.searchsorted(row, row)
                if own_leaf:
                    visits = {x: np.flatnonzero(leaf[row] == x) for x in np.unique(leaf[row])}
                else:
                    visits = leaves_to_visit(tree, vectors[row], low, high)
                for x, own in visits.items():
                    used, query = np.unique(row[own], return_inverse=True)
                    values = [ids[used], labels[used], vectors[used], query.astype(np.int64), place[own].astype(np.int64), low[own], high[own]]
                    yield pa.RecordBatch.from_arrays([pa.array([int(x)]), *[pa.array([v.tobytes()]) for v in values]], ["leaf", *fields])

    def match(batches):
        for batch in batches:
            for r in batch.to_pylist():
                ids, labels, query, place, found, classes = (np.frombuffer(r[c], np.int64) for c in ("q_ids", "q_labels", "query", "place", "ids", "labels"))
                low, high = np.frombuffer(r["low"]), np.frombuffer(r["high"])
                # Whole numbers below 2**53 add up exactly.
                scores = np.frombuffer(r["q_vectors"]).reshape(len(ids), -1) @ np.frombuffer(r["vectors"]).reshape(len(found), -1).T
                allowed = ((labels[:, None] == classes) == same_label) & (ids[:, None] != found)
                scores = np.where(allowed, scores, np.nan)
                order = np.lexsort([found])
                own = scores[query][:, order]
                own = np.where((own >= low[:, None]) & (own <= high[:, None]), own, -np.inf)
                # The k-th best score, then of equal ones those with the smallest ids.
                n = min(k, own.shape[1])
                least = np.partition(own, -n, axis=1)[:, -n]
                over = own > least[:, None]
                ties = (own == least[:, None]) & (least > -np.inf)[:, None]
                w, x = np.nonzero(over | ties & (np.cumsum(ties, 1) <= n - over.sum(1)[:, None]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[query[w]]), pa.array(place[w]), pa.array(found[order[x]]), pa.array(own[w, x].astype(np.int64))],
                                                 ["id", "window", "found", "score"])

    fields = ["q_ids", "q_labels", "q_vectors", "query", "place", "low", "high"]
    visits = queries.select("id", "label", "vector", "leaf", "windows").mapInArrow(visit, "leaf long, " + ", ".join(f"{f} binary" for f in fields))
    # A leaf's blocks are numbered apart from their vectors, so that each block is a key of its own and no leaf burdens one task.
    # Compressed, queries and blocks look small, but they are too large to be sent to every executor.
    pairs = visits.hint("merge").join(index.blocks.select("leaf", "block"), "leaf").drop("leaf").hint("merge").join(index.blocks.drop("leaf"), "block").drop("block")
    found = pairs.mapInArrow(match, "id long, window long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def search(index: Index, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``best_in_windows`` over all leaves. What a query's own leaf holds first narrows its windows from below."""
    own = best_in_windows(index, queries, k, same_label, own_leaf=True).where(F.col("rank") == k)
    known = own.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("known"))
    narrowed = F.transform("windows", lambda w, i: F.struct(
        F.greatest(w["low"], F.coalesce(F.try_element_at("known", i.cast("long")), w["low"]).cast("double")).alias("low"), w["high"].alias("high")))
    return stored(best_in_windows(index, stored(queries.join(known, "id", "left").withColumn("windows", narrowed), "search-windows"), k, same_label), "search-results")


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score a little lower.

    Vectors are made whole numbers: each component times ``scale``, rounded down. A score is the inner product with the anchor;
    higher ones come first, then smaller ids. A negative's score is from ``least`` to ``most`` percent of the positive's. Rows without id
    or label, and those whose vector is null or has a null, infinite or undefined component, take no part. Shorter vectors are
    continued with zeros. Rows of one id are never each other's positives, and an anchor whose id is repeated is searched once,
    with its least label and vector. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    spark = embeddings.sparkSession
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), anchors.alias("anchor"),
                             F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", wrong))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = rows.withColumn("vector", F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(max(width or 0, 1)) - F.size("vector"))))
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    index = build_index(rows)
    if index is None:
        return spark.createDataFrame([], result)
    chosen = rows.where("anchor").select("id").distinct()
    queries = index.vectors.join(chosen, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector", "leaf")).alias("q")).select("id", "q.*")
    window = lambda low, high: F.struct(F.lit(low).cast("double").alias("low"), F.lit(high).cast("double").alias("high"))
    anchors_found = stored(queries.withColumn("windows", F.array(window(float("-inf"), float("inf")))), "anchors")
    best = search(index, anchors_found, positives, True)
    ranges = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "found", "score"))).alias("positives"))
    lower = F.transform("positives", lambda p: window(p["score"] * least / 100 - 1e-6, p["score"] * most / 100 + 1e-6))
    asked = anchors_found.drop("windows").join(ranges, "id").withColumn("windows", lower)
    found = search(index, asked, negatives, False)
    return found.join(ranges, "id").withColumn("p", F.get("positives", F.col("window").cast("int"))).select(
        F.col("id").alias("anchor_id"), F.col("p.found").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
