"""Near-duplicate groups by SimHash, with distances counted on bit planes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.components import connected_components
from emberlog.llm.storage import stored

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: bit b is set if more than half of the shingles' XXH64 hashes have it set.

    Words are runs of anything but ASCII white space, with A to Z lower-cased. A shingle is ``shingle``
    consecutive words joined by spaces; a shorter text is one shingle, and a text without words gives 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    stops = (ends[size - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(stops), HASHES_AT_ONCE):
        part = zip(starts[i:i + HASHES_AT_ONCE], stops[i:i + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id``, ``version`` (a hash of the text) and ``fingerprint`` (a signed long) of each row."""

    def run(batches):
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))], ["id", "version", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), F.make_valid_utf8(text).alias("text")).mapInArrow(
        run, f"id {kind}, version long, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, packed into 64-bit words; bits that never differ are left out."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).T
    bits = np.pad(bits, ((0, 0), (0, -len(prints) % 64)), mode="edge")
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view("<u8")


def within_radius(planes: np.ndarray, query: int, radius: int) -> np.ndarray:
    """Mask words of the fingerprints at most ``radius`` bits from ``query``.

    The distances of 64 fingerprints per word are counted at once in bit-sliced counters with carry-save
    additions. Counting stops when every counter has passed the radius.
    """
    full = ~np.uint64(0)
    width = (radius + 1).bit_length()
    count = np.zeros((width, planes.shape[1]), np.uint64)
    over = np.zeros(planes.shape[1], np.uint64)
    start = (1 << width) - radius - 1  # counters start here, so that they overflow beyond the radius
    for k in range(width):
        if start >> k & 1:
            count[k] = full
    for b, plane in enumerate(planes):
        carry = plane ^ full if query >> b & 1 else plane
        for k in range(width):
            count[k], carry = count[k] ^ carry, count[k] & carry
        over |= carry
        if b >= radius and (over == full).all():
            break
    return ~over


def group_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one group that are within ``radius`` of each other, directly or by a
    chain: one for each fingerprint but the first of its chain."""
    planes, links = bit_planes(prints), []
    varying = [b for b in range(BITS) if (prints >> np.uint64(b) & np.uint64(1)).any()
               and not (prints >> np.uint64(b) & np.uint64(1)).all()]
    planes = planes[varying]
    left = np.ones(len(prints), bool)
    for first in range(len(prints)):
        if not left[first]:
            continue
        left[first], todo = False, [first]
        while todo:
            value = int(prints[todo.pop()])
            query = sum((value >> b & 1) << i for i, b in enumerate(varying))
            near = np.unpackbits(within_radius(planes, query, radius).view(np.uint8), bitorder="little")
            found = np.flatnonzero(near[:len(prints)].astype(bool) & left)
            left[found] = False
            todo += found.tolist()
            links += [(int(prints[first]), int(prints[j])) for j in found]
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) at most ``radius`` bits apart.

    Fingerprints are cut into ``radius + 6`` bands; two within the radius agree on all but ``radius`` bands,
    so each fingerprint goes to one group per choice of bands to leave out. Members of a group differ only
    in the bits left out, which bounds its size: 65,536 fingerprints for a radius of 2. The links connect
    whole chains inside a group rather than listing all its pairs.
    """
    bands = radius + 6
    edges = [BITS * i // bands for i in range(bands + 1)]
    masks = []
    for out in combinations(range(bands), radius):
        mask = (1 << BITS) - 1
        for i in out:
            mask &= ~((1 << edges[i + 1]) - (1 << edges[i]))
        masks.append(mask - (1 << BITS) if mask >> 63 else mask)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(masks)]))
    groups = (prints.select("fingerprint", keys.alias("k")).groupBy("k.choice", "k.key")
              .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def run(batches):
        for batch in batches:
            links = set()
            for members in batch.column(0):
                links.update(group_links(np.asarray(members.values).view(np.uint64), radius))
            pairs = np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``version`` (a hash of its text), ``fingerprint``, ``root`` (the fingerprint that
    names its group) and ``component``, the smallest id reachable.

    Two texts are linked when their fingerprints differ in at most ``radius`` bits, and groups follow links
    to the end. Equal fingerprints are merged before the search, so copies cost one row each. Null and blank
    texts share the fingerprint 0. Repeated ids stay as rows; a null id keeps its row and belongs to its
    text's group, whose smallest id is then null only if no row of it has one.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "root").select("fingerprint", "root", "component")
    return rows.join(named, "fingerprint").select("id", "version", "fingerprint", "root", "component")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the one with the smallest id of each group stays.

    Null ids come last. Of rows equal in id and text one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, radius)
    rows = groups.groupBy("root", "id", "version").agg(F.count("*").alias("n"))
    first = stored(rows.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("last"), "id", "version", "n")).alias("r"))
                   .select("r.id", "r.version", "r.n"), "group-firsts")
    same = docs[id_col].eqNullSafe(first["id"]) & (F.xxhash64(docs[text_col].cast("string")) == first["version"])
    kept = docs.join(first, same, "left_semi")
    return kept.dropDuplicates([id_col, text_col]) if first.where("n > 1").limit(1).count() else kept
