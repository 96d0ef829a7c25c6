"""Prefix tree of conversations: which beginnings conversations share, and what sharing them saves."""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

CELLS = 1 << 20
"""Conversations times turns that are merged at once."""

LEAST_ROWS = 16
"""Conversations that are merged at once however long they are, so that every level leaves fewer of them."""

NONE = np.iinfo(np.int64).max

SUMS = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "end1", "end2")
"""What is added up over the conversations of a node; of ``conv_id`` the smallest is taken."""

MERGED = pa.schema([
    ("depth", pa.int32()), *[(k, pa.int64()) for k in (*SUMS, "parent_conv_id")], ("key", pa.binary()), ("parent_key", pa.binary()),
    ("path", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("sums", pa.list_(pa.int64()))])
"""A finished node, or without a depth a conversation at the edge of its range, with its ``SUMS`` for every depth in a row."""


def conversation_paths(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Conversations as numbers: ``id``, ``path`` with two hashes for each turn, ``lengths`` of the texts, and ``ends``, a hash of all turns.

    The turns are an array of structs with ``role`` and ``text``; null ones are empty, and so is a null array. Rows without an id are
    left out.
    """
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    part = lambda t, name: F.coalesce(t[name].cast("string"), F.lit(""))
    # The first hash of a turn is above zero, so that a conversation comes before those that continue it.
    first = lambda t: F.shiftrightunsigned(F.xxhash64(part(t, "role"), part(t, "text")), 1).bitwiseOR(F.lit(1).cast("long"))
    path = F.flatten(F.transform(turns, lambda t: F.array(first(t), F.xxhash64(part(t, "text"), part(t, "role"), F.lit(1)))))
    found = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), path.alias("path"), F.transform(turns, lambda t: F.length(part(t, "text")).cast("long")).alias("lengths"))
    return stored(found.withColumn("ends", F.struct(F.xxhash64("path", F.lit(1)).alias("end1"), F.xxhash64("path", F.lit(2)).alias("end2"))), "conversation-paths")


def prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A digest of every beginning of a path, from the empty one on."""
    digest = blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns.reshape(-1, 2):
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def padded(values: list[np.ndarray], width: int) -> np.ndarray:
    """A matrix with a row for each array, filled up with zeros."""
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < np.array([len(v) for v in values])[:, None]] = np.concatenate(values)
    return out


def merge_range(paths: list[np.ndarray], lengths: list[np.ndarray], sums: np.ndarray, lowest: bool, whole: bool) -> list[dict]:
    """Nodes of the tree over a range of different conversations, as columns for each depth, and the conversations at its edges.

    ``sums`` holds ``SUMS`` by conversation and depth. Rows are sorted by their padded paths. A node begins at every row where a
    turn up to its depth changes, and its sums reach to the row before the next beginning. Nodes that hold the first or the last row
    may go on in the next range, unless this one is the ``whole`` table. Their sums stay with these two rows, to be merged with
    those of other ranges. Only nodes that were once at an edge need a key, so there are none on the ``lowest`` level.
    """
    n, size = len(paths), np.array([len(x) for x in lengths])
    width = int(size.max()) + 1
    turns = padded(paths, 2 * width - 2)
    order = np.lexsort(turns.T[::-1]) if width > 1 else np.arange(n)
    turns, size, letters, sums = turns[order], size[order], padded(lengths, width - 1)[order], sums[:, order]
    begins = np.zeros((n, width), bool)
    begins[0] = True
    begins[1:, 1:] = (turns[1:] != turns[:-1]).reshape(n - 1, width - 1, 2).any(2)
    np.logical_or.accumulate(begins, 1, out=begins)
    inside = np.arange(width) <= size[:, None]
    begins &= inside
    edges = [] if whole else sorted({0, n - 1})
    keys = {r: prefix_keys(turns[r, :2 * size[r]]) for r in (edges if lowest else range(n))}
    left = {r: np.zeros((size[r] + 1, len(SUMS)), np.int64) for r in edges}
    out, below = [], None
    for depth in range(width - 1, -1, -1):
        rows = np.flatnonzero(begins[:, depth])
        own = inside[:, depth]
        total = {k: np.minimum.reduceat(np.where(own, v, NONE), rows) if k == "conv_id" else np.add.reduceat(np.where(own, v, 0), rows)
                 for k, v in zip(SUMS, sums[:, :, depth])}
        holds = {r: np.searchsorted(rows, r, "right") - 1 for r in edges if size[r] >= depth}
        unfinished = np.isin(np.arange(len(rows)), list(holds.values()))
        if below is not None:
            # Finished nodes add to their parents, and learn the parents' ids or keys.
            parents = (np.searchsorted(rows, below["rows"], "right") - 1)
            for k, more in (("n_children", np.ones(len(parents))), ("n_leaves", below["n_leaves"]), ("saved_tokens", below["saved_tokens"])):
                np.add.at(total[k], parents, more.astype(np.int64))
            known = {p: keys[r][depth] for r, p in holds.items()}
            below["parent_key"] = [known.get(p) for p in parents] if known else [None] * len(parents)
            below["parent_conv_id"] = np.where(unfinished[parents], NONE, total["conv_id"][parents])
        done = ~unfinished
        for r, p in holds.items():
            # A node that holds both edges leaves its sums with the first row.
            first = r == edges[0] or holds.get(edges[0]) != p
            left[r][depth] = [total[k][p] if first else NONE if k == "conv_id" else 0 for k in SUMS]
        total["n_leaves"] += total["n_children"] == 0
        if depth:
            total["saved_tokens"] += (total["n_convs"] - 1) * letters[rows, depth - 1]
        below = {"depth": np.full(done.sum(), depth), "rows": rows[done], **{k: v[done] for k, v in total.items()}}
        below["key"] = [None if lowest else keys[r][depth] for r in below["rows"]]
        below |= {"parent_conv_id": np.full(len(below["rows"]), NONE), "parent_key": [None] * len(below["rows"])}
        out.append(below)
    return out + [{"path": turns[r, :2 * size[r]], "lengths": letters[r, :size[r]], "sums": left[r].ravel()} for r in edges]


def _merge(lowest: bool, whole: bool):
    """A task that merges the sorted rows of its partition, as many at a time as ``CELLS`` allows."""
    def flush(rows: list[dict]):
        paths, lengths = ([np.array(r[k], np.int64) for r in rows] for k in ("path", "lengths"))
        width = max(map(len, lengths)) + 1
        sums = np.zeros((len(SUMS), len(rows), width), np.int64)
        for i, r in enumerate(rows):
            if lowest:
                sums[0, i], sums[1, i], sums[5:, i, len(lengths[i])] = r["n"], r["id"], (r["ends"]["end1"], r["ends"]["end2"])
            else:
                sums[:, i, :len(lengths[i]) + 1] = np.array(r["sums"]).reshape(-1, len(SUMS)).T
        for found in merge_range(paths, lengths, sums, lowest, whole):
            size = len(found["depth"]) if "depth" in found else 1
            columns = []
            for field in MERGED:
                value = found.get(field.name)
                if value is None:
                    columns.append(pa.nulls(size, field.type))
                elif "depth" not in found:
                    columns.append(pa.array([value], field.type))
                else:
                    columns.append(pa.array(value, field.type, mask=np.asarray(value) == NONE if field.name == "parent_conv_id" else None))
            yield pa.RecordBatch.from_arrays(columns, schema=MERGED)

    def run(batches):
        rows, longest = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                longest = max(longest, len(row["lengths"]) + 1)
                if not whole and len(rows) >= LEAST_ROWS and (len(rows) + 1) * longest > CELLS:
                    yield from flush(rows)
                    rows, longest = [], len(row["lengths"]) + 1
                rows.append(row)
        if rows:
            yield from flush(rows)

    return run


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per node: every different sequence of first turns of the conversations, from the empty one on.

    ``paths`` comes from ``conversation_paths``. A node's members are the conversations that begin with its turns. Returns ``conv_id``,
    the smallest id among them, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or
    below it), ``saved_tokens`` (letters that needn't be read again if each node at or below it is read once for all its members),
    and ``ends``, the same as in ``paths`` for the conversations that have just these turns, null if none has. Repeated rows count as
    often as they occur. Without conversations there are no nodes.

    Equal conversations are counted first, so that a popular one is no burden. The others are dealt into ranges of their turns, which
    are merged by themselves. The conversations at the edges of ranges are merged again in the same way, until one range is left.
    """
    kind = ", ".join(f"{f.name} {t}" for f, t in zip(MERGED, ["int", *["long"] * 8, "binary", "binary", *["array<long>"] * 3]))
    level = stored(paths.groupBy("path", "lengths", "ends").agg(F.count("*").alias("n"), F.min("id").alias("id")), "different-conversations")
    levels, whole = [], False
    while not whole:
        rows, cells, longest = level.agg(F.count("*"), F.sum(F.size("lengths") + 1), F.max(F.size("lengths") + 1)).first()
        whole = rows <= LEAST_ROWS or rows * longest <= CELLS
        # What fits in one step is merged by one task; otherwise every range gets enough rows to leave far fewer.
        parts = 1 + int(min((cells or 0) // CELLS, rows // (8 * LEAST_ROWS)))
        dealt = level.coalesce(1) if whole else level.repartitionByRange(parts, "path").sortWithinPartitions("path")
        merged = stored(dealt.mapInArrow(_merge(not levels, whole), kind), "prefix-nodes")
        levels.append(merged.where("depth is not null").drop("path", "lengths", "sums"))
        level = merged.where("depth is null").select("path", "lengths", "sums")
    nodes = levels[0]
    for more in levels[1:]:
        nodes = nodes.unionByName(more)
    # Nodes at the edges of ranges are finished later than their children, which know them by their keys.
    later = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("later_id"))
    named = nodes.where("parent_key is not null").join(later, "parent_key", "left").withColumn("parent_conv_id", F.col("later_id")).drop("later_id")
    nodes = nodes.where("parent_key is null").unionByName(named)
    ends = F.when((F.col("end1") != 0) | (F.col("end2") != 0), F.struct("end1", "end2"))
    return nodes.select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends.alias("ends"))


def ending_digests(paths: DataFrame) -> DataFrame:
    """For conversations with the same turns, the SHA-256 of their ids: decimal, in numerical order, joined by commas.

    Returns ``ends`` as in ``paths`` and ``ends_sha256``, lower-case hexadecimal. Ids are sorted in ranges, so a popular conversation
    is spread over many tasks; its ids come back together as long strings, and are hashed one string at a time.
    """
    def join(batches):
        for batch in batches:
            ids, ends = batch.column("id").to_numpy(), batch.column("ends")
            hashes = np.stack([ends.field(k).to_numpy() for k in ("end1", "end2")])
            cuts = [*np.flatnonzero(np.concatenate([[True], (hashes[:, 1:] != hashes[:, :-1]).any(0)])), len(ids)] if len(ids) else [0]
            texts = [",".join(map(str, ids[a:z].tolist())) for a, z in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([ends.take(pa.array(cuts[:-1], pa.int64())), pa.array(ids[cuts[:-1]]), pa.array(texts, pa.string())],
                                             ["ends", "first", "ids"])

    def digest(batches):
        last, state = None, None
        for batch in batches:
            done = []
            for ends, ids in zip(batch.column("ends").to_pylist(), batch.column("ids")):
                if ends == last:
                    state.update(b",")
                else:
                    done += [(last, state.hexdigest())] if state else []
                    last, state = ends, sha256()
                state.update(ids.as_buffer())
            yield result(done)
        yield result([(last, state.hexdigest())] if state else [])

    def result(rows: list[tuple]) -> pa.RecordBatch:
        kind = pa.struct([("end1", pa.int64()), ("end2", pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["ends", "ends_sha256"])

    kind = "ends struct<end1: long, end2: long>"
    texts = paths.select("ends", "id").repartitionByRange("ends", "id").sortWithinPartitions("ends", "id").mapInArrow(join, f"{kind}, first long, ids string")
    return texts.repartition("ends").sortWithinPartitions("ends", "first").mapInArrow(digest, f"{kind}, ends_sha256 string")
