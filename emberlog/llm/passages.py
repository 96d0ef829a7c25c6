"""Passages that occur more than once in a corpus, found by sorting sampled suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored
from emberlog.llm.words import text_slices

GRAM = 32
"""Bytes that choose the sampled suffixes, and by which they are dealt to buckets."""

BASE = 0x9E3779B97F4A7C15
COMMON_BITS = 20
SAMPLE_DOCS = 1000
PART_BYTES = 4 << 20
"""Bytes of a long text that are hashed at once."""

WINDOWS_AT_ONCE = 100_000
"""Windows sorted at once, unless more have the same leading bytes. Few fit the processor's cache, which sorts them faster."""

CONTEXTS_AT_ONCE = 10_000
"""Different runs with the same leading bytes that are sorted in one place. More are compared by hashes of their windows."""


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    factors = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(n + 1, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


class Suffixes:
    """Hashes and chosen suffixes of many texts laid end to end."""

    def __init__(self, data: np.ndarray):
        self.data = data
        powers, self.inverse = _powers(len(data))
        with np.errstate(over="ignore"):
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])

    def hashes(self, start: np.ndarray | int, stop: np.ndarray | int, at: np.ndarray | slice) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``stop``, the same wherever the bytes stand."""
        value = (self.sums[stop] - self.sums[start]) * self.inverse[at]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> np.uint64(32)

    def grams(self) -> np.ndarray:
        n = len(self.data) - GRAM + 1
        return self.hashes(slice(0, n), slice(GRAM, GRAM + n), slice(0, n))

    def chosen(self, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every window of ``size`` bytes, where its chosen suffix starts, and the hashes of all grams.

        It is the gram with the smallest hash, the first of equal ones, and a common gram only if there is no other.
        The choice depends on the window's bytes alone, so equal windows choose the same place.
        """
        grams = self.grams()
        rank = (grams >> np.uint64(1)) | common[grams & np.uint64((1 << COMMON_BITS) - 1)].astype(np.uint64) << np.uint64(63)
        rank = rank & ~np.uint64((1 << 26) - 1) | np.arange(len(rank), dtype=np.uint64)
        span, width = size - GRAM + 1, 1
        while 2 * width <= span:
            rank = np.minimum(rank[:-width], rank[width:])
            width *= 2
        if span > width:
            rank = np.minimum(rank[:width - span], rank[span - width:])
        return (rank & np.uint64((1 << 26) - 1)).astype(np.int64), grams


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each starts, with the end last."""
    rows = texts.cast(pa.binary()).to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)])


def _runs(texts: pa.Array, size: int, common: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows that choose the same suffix: text, first and last window, place of the suffix, and hashes of
    its gram and of all bytes of the run."""
    found = {k: [] for k in ("row", "first", "last", "at", "gram", "context")}
    data, starts = _laid_out(texts)
    # Long texts are cut into parts that overlap by one window.
    step = PART_BYTES
    for lo in range(0, max(1, len(data)), step):
        part = data[lo:lo + step + size - 1]
        if len(part) < size:
            break
        suffixes = Suffixes(part)
        at, grams = suffixes.chosen(size, common)
        begin = np.arange(len(at)) + lo
        row = np.searchsorted(starts, begin, "right") - 1
        inside = begin + size <= starts[row + 1]
        begin, row, at = begin[inside] - lo, row[inside], at[inside]
        if not len(at):
            continue
        new = np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])])
        first = begin[new]
        last = begin[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(at) - 1]])]
        row, at = row[new], at[new]
        offset = lo - starts[row]
        for k, v in (("row", row), ("first", first + offset), ("last", last + offset), ("at", at + offset),
                     ("gram", grams[at].view(np.int64)), ("context", suffixes.hashes(first, last + size, first).view(np.int64))):
            found[k].append(v)
    return {k: np.concatenate(v) if v else np.empty(0, np.int64) for k, v in found.items()}


def _windows(contexts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each context starts when they are laid end to end, and the context and place of all their windows."""
    lengths = np.array([len(c) for c in contexts], np.int64)
    starts, counts = np.cumsum(lengths) - lengths, lengths - size + 1
    owner = np.repeat(np.arange(len(contexts)), counts)
    return starts, owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]


def repeated_windows(contexts: list[bytes], size: int) -> list[np.ndarray]:
    """For each context, the starts of its windows of ``size`` bytes that also occur elsewhere in ``contexts``.

    Multikey quicksort over all windows at once: they are sorted by eight bytes at a time, and only windows that
    still share all bytes so far with another go on to the next eight.
    """
    starts, owner, place = _windows(contexts, size)
    joined = b"".join(contexts)
    words = np.frombuffer(joined + bytes(16 - len(joined) % 8), ">u8").astype(np.uint64)
    group = np.zeros(len(place), np.int64)
    for depth in [*range(0, size - 7, 8), size - 8]:
        at = place + depth
        shift = (at % 8 * 8).astype(np.uint64)
        key = words[at // 8] << shift | words[at // 8 + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
        if len(place) != 1 and (key[1:] == key[:-1])[group[1:] == group[:-1]].all():
            continue  # the windows of every group agree on these bytes
        order = np.lexsort((key, group))
        key, ordered = key[order], group[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (ordered[1:] != ordered[:-1]), [True]])
        group = np.cumsum(new[:-1])
        shared = ~(new[:-1] & new[1:])
        place, owner, group = place[order][shared], owner[order][shared], group[shared]
    order = np.lexsort((place, owner))
    place, owner = place[order] - starts[owner[order]], owner[order]
    return np.split(place, np.searchsorted(owner, np.arange(1, len(contexts))))


def _common_grams(texts: DataFrame, size: int) -> np.ndarray:
    """Marks of grams in over a fiftieth of the first documents, by their low bits.

    They only steer the choice of suffixes away from lines that stand in very many documents; which grams are
    marked has no influence on what is found.
    """
    def run(batches):
        for batch in text_slices(batches, "text"):
            for text in batch.column("text"):
                data = np.frombuffer(text.as_py(), np.uint8)
                parts = [data[lo:lo + PART_BYTES + GRAM - 1] for lo in range(0, len(data) - size + 1, PART_BYTES)]
                bits = [np.unique(Suffixes(part).grams() & np.uint64((1 << COMMON_BITS) - 1)).astype(np.int32) for part in parts if len(part) >= GRAM]
                if bits:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(bits)))], ["bits"])

    sample = texts.select("text").limit(SAMPLE_DOCS).mapInArrow(run, "bits int").groupBy("bits").count()
    marks = np.zeros(1 << COMMON_BITS, bool)
    marks[[r["bits"] for r in sample.where(f"count > {SAMPLE_DOCS // 50}").select("bits").collect()]] = True
    return marks


def _spans_by_hash(pieces: DataFrame, size: int) -> DataFrame:
    """Repeated spans of runs whose leading bytes stand in very many different runs.

    Every window is counted by its hash, so the work spreads over all tasks however frequent the leading bytes are. The
    windows of a run overlap, so the repeated ones make one span.
    """
    def run(batches):
        for batch in text_slices(batches, "bytes", 1 << 17):
            contexts = batch.column("bytes").to_pylist()
            starts, owner, place = _windows(contexts, size)
            hashes = Suffixes(np.frombuffer(b"".join(contexts), np.uint8)).hashes(place, place + size, place)
            begin = place - starts[owner] + batch.column("first").to_numpy()[owner]
            rows = batch.select(["id", "version", "first", "n"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(begin), pa.array(hashes.view(np.int64))],
                                             [*rows.schema.names, "start", "window"])

    kind = pieces.schema["id"].dataType.simpleString()
    windows = stored(pieces.select("id", "version", "first", "n", "bytes").mapInArrow(
        run, f"id {kind}, version long, first long, n long, start long, window long"), "suffix-windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    return windows.where("n = 1").join(twice, "window", "left_semi").groupBy("id", "version", "first").agg(
        F.min("start").alias("start"), (F.max("start") + size).alias("stop")).drop("first")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200,
                contexts_at_once: int = CONTEXTS_AT_ONCE) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_bytes``, ``spans`` (start and stop in bytes, merged) and ``kept``, the text's
    bytes without the spans.

    A span is covered by strings of ``size`` bytes that start at two places or more, in the same text or another; all
    places are cut. Null texts are empty. Rows equal in id and text are copies of each other and both are cut.

    Every window of ``size`` bytes is filed under one suffix inside it, chosen by content. Neighbouring windows with the same
    choice form a run. A run whose bytes occur twice is repeated as a whole. Of the others, those that share their
    suffix's leading bytes with another run are dealt to range partitions by these bytes, with splitters that Spark samples,
    and sorted there. Runs with equal leading bytes meet in one partition, so nothing is missed at its boundaries. Where more
    than ``contexts_at_once`` different runs have the same leading bytes, their windows are counted by hash instead.
    """
    # Texts are only bytes here, so they needn't be valid UTF-8.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("version"), "text")
    kind = texts.schema["id"].dataType.simpleString()
    marks = texts.sparkSession.sparkContext.broadcast(np.packbits(_common_grams(texts, size)))

    def find(batches):
        common = np.unpackbits(marks.value).astype(bool)
        for batch in text_slices(batches, "text"):
            runs = _runs(batch.column("text"), size, common)
            rows = pa.array(runs.pop("row"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("version").take(rows), *[pa.array(v) for v in runs.values()]],
                ["id", "version", *runs])

    runs = stored(texts.mapInArrow(find, f"id {kind}, version long, first long, last long, at long, gram long, context long"),
                  "suffix-runs")
    contexts = runs.groupBy("gram", "context").agg(F.count("*").alias("n"))
    shared = contexts.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    known = stored(contexts.join(shared, "gram").select("gram", "context", "n", "kinds"), "shared-runs")
    found = stored(runs.join(known, ["gram", "context"]), "repeated-runs")
    whole = found.where("n > 1").select("id", "version", F.col("first").alias("start"), (F.col("last") + size).alias("stop"))

    # One run stands for all with the same bytes.
    single = found.where("kinds > 1").groupBy("gram", "context").agg(
        F.min(F.struct("id", "version", "first", "last", "at")).alias("r"), F.first("n").alias("n"),
        (F.first("kinds") > contexts_at_once).alias("frequent"))
    wanted = single.select("r.id", "r.version", F.struct("r.first", "r.last", "r.at", "n", "frequent").alias("run")).groupBy(
        "id", "version").agg(F.collect_list("run").alias("runs"))

    def cut(batches):
        for batch in batches:
            rows = []
            for i, version, text, found in zip(*[c.to_pylist() for c in batch.columns]):
                data = text
                rows += [(i, version, r["first"], r["n"], r["frequent"], data[r["at"]:r["at"] + GRAM], data[r["first"]:r["last"] + size]) for r in found]
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "version", "first", "n", "frequent", "lead", "bytes"])

    def same(other: DataFrame):
        return texts["id"].eqNullSafe(other["id"]) & (texts["version"] == other["version"])

    pieces = texts.join(wanted, same(wanted)).select(texts["id"], texts["version"], "text", "runs").mapInArrow(
        cut, f"id {kind}, version long, first long, n long, frequent boolean, lead binary, bytes binary")
    pieces = stored(pieces, "suffix-contexts")
    buckets = pieces.where("not frequent").repartitionByRange("lead").sortWithinPartitions("lead")

    def compare(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        out = []
        for row, starts in zip(rows, repeated_windows([r["bytes"] for r in rows], size)):
            if row["n"] == 1 and len(starts):
                out.append((row["id"], row["version"], row["first"] + int(starts[0]), row["first"] + int(starts[-1]) + size))
        columns = list(zip(*out)) or [[]] * 4
        kinds = [schema.field("id").type, pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "version", "start", "stop"])

    def sort(batches):
        waiting, windows = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if windows > WINDOWS_AT_ONCE and row["lead"] != waiting[-1]["lead"]:
                    yield compare(waiting, batch.schema)
                    waiting, windows = [], 0
                waiting.append(row)
                windows += len(row["bytes"]) - size + 1
            schema = batch.schema
        if waiting:
            yield compare(waiting, schema)

    partial = buckets.mapInArrow(sort, f"id {kind}, version long, start long, stop long")
    if not pieces.where("frequent").isEmpty():
        partial = partial.unionByName(_spans_by_hash(pieces.where("frequent"), size))
    spans = whole.unionByName(partial).groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches):
        for batch in batches:
            kept, merged = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, joined = text.as_py(), []
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    if joined and s["start"] <= joined[-1]["stop"]:
                        joined[-1]["stop"] = max(joined[-1]["stop"], s["stop"])
                    else:
                        joined.append(dict(s))
                edges = [0, *[e for s in joined for e in (s["start"], s["stop"])], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append(joined)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(batch.column("text")).cast(pa.int64()), pa.array(merged, batch.schema.field("spans").type),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    return texts.join(spans, same(spans), "left").select(texts["id"], "text", "spans").mapInArrow(
        remove, f"id {kind}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
