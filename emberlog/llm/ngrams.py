"""Katz backoff language model: discounted n-gram counts over a whole corpus, and the probability of every text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored
from emberlog.llm.words import hash_words, split_words, text_slices

BLOCK_BYTES = 4 << 20
"""Text whose n-grams are counted together before they are sent to be added up."""

BLOCKS_PER_BUCKET = 2
"""Blocks for each bucket that adds up counts; a bucket gets about as many n-grams as these blocks have."""

BLOCKS_PER_TASK = 4
"""Blocks that a task scores one after the other, to send the sums of their contexts together."""

TURING = 5
"""Counts up to this one are discounted by Good and Turing's estimate."""

RESERVE = 0.05
"""Occurrences taken from every larger count, so that each context leaves some probability to unseen words."""

SHARE = 1 << 42
"""Shares of probability are stored as whole numbers of this fraction, which take fewer bytes."""

END, START = np.uint64(0xE7D5A1B90C3F2468), np.uint64(0x51A2B3C4D5E6F708)


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers byte plane by byte plane; rising ones should be given as differences."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    """Undo ``pack`` for ``n`` numbers."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, decompressed_size=n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def ngram_keys(words: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams ending at each word, for n from 1 to ``order``; ``first`` marks the first words of texts.

    An n-gram's context is the shorter n-gram that ends one word before. Before a text's first word stands a start mark.
    """
    keys = [words]
    for n in range(1, order):
        before = np.concatenate([[START], keys[-1][:-1]])
        before[first] = START + np.uint64(n)
        mixed = (before ^ before >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + words
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        keys.append(mixed ^ mixed >> np.uint64(27))
    return keys


def added_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    unique, place = np.unique(keys, return_inverse=True)
    return unique, *(np.bincount(place, v, len(unique)) for v in values)


def discounts(times: dict[int, int]) -> np.ndarray:
    """What is left of each count up to ``TURING``, from how many n-grams have which count.

    These are Katz's factors, which keep the larger counts whole. Where a small corpus gives no factor between 0 and 1,
    half an occurrence is taken instead.
    """
    n = [times.get(r, 0) for r in range(TURING + 2)]
    rest = (TURING + 1) * n[TURING + 1] / n[1] if n[1] else 1.0
    out = np.ones(TURING + 1)
    for r in range(1, TURING + 1):
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        out[r] = kept if 0 < kept < 1 else 1 - 0.5 / r
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after discounting."""
    small = counts <= TURING
    return np.where(small, counts * factors[np.where(small, counts, 0)], counts - RESERVE)


def _blocks(docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Texts as word hashes, many texts to a row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            rows, codes, words = split_words(batch.column("text"))
            sizes = np.bincount(rows, minlength=batch.num_rows).astype(np.int32)
            held = batch.column("held").to_numpy(zero_copy_only=False).astype(np.uint8)
            row = {"ids": batch.column("id").to_pylist(), "learned": int((held == 0).sum()), "held": held.tobytes(), "sizes": sizes.tobytes(), "n": len(codes),
                   "codes": pack(codes.astype(np.int32)), "n_words": len(words), "words": hash_words(words).tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema)

    sample = docs.select(F.array(F.col(id_col)).alias("ids")).limit(0).toArrow().schema.field("ids")
    schema = pa.schema([sample, ("learned", pa.int64()), ("held", pa.binary()), ("sizes", pa.binary()), ("n", pa.int64()), ("codes", pa.binary()),
                        ("n_words", pa.int64()), ("words", pa.binary())])
    blocks = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held")).mapInArrow(
        run, f"ids array<{kind}>, learned long, held binary, sizes binary, n long, codes binary, n_words long, words binary")
    return stored(blocks.select(F.monotonically_increasing_id().alias("block"), "*"), "word-blocks")


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token with an end after each text, each token's text, the first tokens, and the held-out texts."""
    sizes = np.frombuffer(row["sizes"], np.int32)
    words = np.frombuffer(row["words"], np.uint64)[unpack(row["codes"], row["n"], np.int32)]
    tokens = np.insert(words, np.cumsum(sizes), END)
    first = np.cumsum(sizes + 1) - sizes - 1
    return tokens, np.repeat(np.arange(len(sizes)), sizes + 1), first, np.frombuffer(row["held"], np.uint8).astype(bool)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _count(blocks: DataFrame, n: int, buckets: int) -> DataFrame:
    """Corpus-wide counts of all n-grams of ``n`` words, and the same counts for the n-grams of each block.

    A block sends each of its distinct n-grams once, so frequent ones don't burden the bucket that adds them up. What it sends
    and gets back is twice the count, plus one if held-out texts have the n-gram.
    Rows without a block tell how many of a bucket's n-grams have each training count, and how often these occur together.
    Counts above ``TURING + 1`` share the last place.
    """
    def ask(batches):
        for row in _rows(batches):
            tokens, text, first, held = _read_block(row)
            known = ~held[text]
            unique, place = np.unique(ngram_keys(tokens, first, n)[-1], return_inverse=True)
            counts = 2 * np.bincount(place[known], minlength=len(unique)).astype(np.int32)
            counts[place[~known]] |= 1
            bucket = ((unique >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            rows = [(row["block"], b, int(z - a), pack(np.diff(unique[a:z], prepend=np.uint64(0))), pack(counts[a:z]))
                    for b, (a, z) in enumerate(zip(cuts, cuts[1:])) if z > a]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "bucket", "size", "keys", "counts"])

    def add(table: pa.Table) -> pa.Table:
        asked = table.to_pylist()
        keys = [np.cumsum(unpack(r["keys"], r["size"], np.uint64), dtype=np.uint64) for r in asked]
        counts = np.concatenate([unpack(r["counts"], r["size"], np.int32) for r in asked])
        unique, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts >> 1, len(unique)).astype(np.int64)
        answers = 2 * totals
        answers[place[counts & 1 == 1]] |= 1
        bucket = asked[0]["bucket"]
        parts = np.split(answers[place], np.cumsum([r["size"] for r in asked])[:-1])
        out = [{"bucket": bucket, "block": r["block"], "size": r["size"], "answer": pack(part)} for r, part in zip(asked, parts)]
        level = np.minimum(totals, TURING + 2)
        out.append({"bucket": bucket, "times": np.bincount(level, minlength=TURING + 3),
                    "sums": np.bincount(level, totals, TURING + 3).astype(np.int64)})
        return pa.Table.from_pylist(out, pa.schema([
            ("bucket", pa.int32()), ("block", pa.int64()), ("size", pa.int64()), ("answer", pa.binary()),
            ("times", pa.list_(pa.int64())), ("sums", pa.list_(pa.int64()))]))

    asked = blocks.mapInArrow(ask, "block long, bucket long, size long, keys binary, counts binary")
    return stored(asked.groupBy("bucket").applyInArrow(
        add, "bucket int, block long, size long, answer binary, times array<long>, sums array<long>"), "ngram-counts").withColumn("order", F.lit(n))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2,
                smoothing: float = 0.1) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the texts for which ``held_out`` isn't true, and scores all. Tokens are the words, with A to Z
    lower-cased, and one end per text; null texts have just the end. ``score`` is the base-10 logarithm of the text's
    probability: a token takes the discounted share of its longest n-gram that was seen, times the backoff weights of the longer
    contexts that were seen without it. Weights make the probabilities after each context add up to one over the
    known words and one unknown word. ``base_score`` is that of single words with ``smoothing`` added to each count.
    """
    blocks = _blocks(docs, id_col, text_col, held_out)
    n_blocks = blocks.count()
    buckets = 1 + n_blocks // BLOCKS_PER_BUCKET
    # One order after the other, so that only the n-grams of one are on their way at a time.
    counts = [_count(blocks, n, buckets) for n in range(1, order + 1)]
    counts = reduce(DataFrame.unionByName, counts)
    # How many n-grams have which count.
    times = counts.where("block is null").select(F.col("order").alias("n"), F.posexplode(F.arrays_zip("times", "sums")).alias("r", "t")).where(
        "r > 0 and t.times > 0").groupBy("n", "r").agg(F.sum("t.times").alias("k"), F.sum("t.sums").alias("c")).collect()
    factors = [discounts({r["r"]: r["k"] for r in times if r["n"] == n}) for n in range(1, order + 1)]
    total, vocabulary = (sum(r[k] for r in times if r["n"] == 1) for k in ("c", "k"))
    spent = sum(float(discounted(np.array([r["r"]]), factors[0])[0]) * r["k"] if r["r"] <= TURING else r["c"] - RESERVE * r["k"]
                for r in times if r["n"] == 1)
    unknown = 1 - spent / total if total else 1.0
    starts = blocks.agg(F.sum("learned")).first()[0] or 0
    kind = docs.schema[id_col].dataType.simpleString()

    def answered(batches):
        """Each block with its answers by order. Only one block is held at a time."""
        row, answers = None, None
        for r in _rows(batches):
            if r["words"] is not None:
                if row:
                    yield row, answers
                row, answers = r, [[] for _ in range(order)]
            else:
                answers[r["order"] - 1].append(unpack(r["answer"], r["size"], np.int64))
        if row:
            yield row, answers

    def score(batches):
        sums_of = [[] for _ in range(order)]
        for row, answers in answered(batches):
            tokens, text, first, held = _read_block(row)
            keys, seen, asked = ngram_keys(tokens, first, order), [], []
            for k, parts in zip(keys, answers):
                answer = np.concatenate(parts)[np.unique(k, return_inverse=True)[1]]
                seen.append(answer >> 1)
                asked.append(answer & 1 == 1)
            # How often each n-gram's context was seen before any word.
            contexts = [np.full(len(tokens), total)]
            for counts in seen[:-1]:
                before = np.concatenate([[0], counts[:-1]])
                before[first] = starts
                contexts.append(before)
            shares = [discounted(c, f) / np.maximum(h, 1) for c, f, h in zip(seen, factors, contexts)]
            chance, open_ = np.where(seen[0] > 0, shares[0], unknown), []
            for n in range(1, order):
                chance = np.where(seen[n] > 0, shares[n], chance)
                open_.append((seen[n] == 0) & (contexts[n] > 0))
            # A longer n-gram that was seen makes the weights of shorter contexts unnecessary.
            for n in range(order - 2, -1, -1):
                for longer in seen[n + 2:]:
                    open_[n] &= longer == 0
            n_texts = len(held)
            sums = lambda values: np.bincount(text, values, n_texts)
            base = np.log10((seen[0] + smoothing) / (total + smoothing * (vocabulary + 1)))
            yield record("text", n_texts, id=row["ids"], block=row["block"], text=np.arange(n_texts), held=held, n=sums(None), known=sums(seen[0] > 0),
                         x=sums(base), y=sums(np.log10(chance)))
            for n in range(1, order):
                before = np.concatenate([[START], keys[n - 1][:-1]])
                before[first] = START + np.uint64(n)
                missing = open_[n - 1]
                both, times_open = np.unique(np.stack([text[missing].astype(np.uint64), before[missing]]), axis=1, return_counts=True)
                yield record("open", both.shape[1], block=row["block"], text=both[0], order=n, context=both[1], n=times_open)
                # Only contexts in held-out texts can need a weight. Every occurrence adds its part of what discounting took from
                # the n-gram and of its last word's share without the context, so the sums count each distinct n-gram once.
                needed = np.concatenate([[True], asked[n - 1][:-1]])
                needed[first] = True
                learned = ~held[text] & needed
                c, h = seen[n][learned], contexts[n][learned]
                sums_of[n].append(added_up(before[learned], (1 - discounted(c, factors[n]) / c) / h, shares[n - 1][learned] / c))
        for n, parts in enumerate(sums_of):
            if parts:
                context, taken, share = added_up(*map(np.concatenate, zip(*parts)))
                yield record("context", len(context), order=n, context=context, x=taken, share=np.round(share * SHARE).astype(np.int64))

    fields = {"id": kind, "block": "long", "text": "long", "held": "boolean", "n": "long", "known": "long", "order": "int", "context": "long",
              "share": "long", "x": "double", "y": "double"}
    schema = ", ".join(["part string", *[f"{k} {v}" for k, v in fields.items()]])
    kinds = docs.select(F.col(id_col).alias("id")).limit(0).toArrow().schema.field("id").type
    types = {"id": kinds, "held": pa.bool_(), "order": pa.int32(), "x": pa.float64(), "y": pa.float64()}

    def record(part: str, size: int, **values) -> pa.RecordBatch:
        columns = [pa.array([part] * size, pa.string())]
        for k in fields:
            value, arrow = values.get(k), types.get(k, pa.int64())
            if isinstance(value, int):
                value = np.full(size, value)
            if isinstance(value, np.ndarray):
                value = value.view(np.int64) if value.dtype == np.uint64 else value.astype(arrow.to_pandas_dtype())
            columns.append(pa.nulls(size, arrow) if value is None else pa.array(value, arrow))
        return pa.RecordBatch.from_arrays(columns, ["part", *fields])

    # A block comes first, then its answers in the order of its n-grams. A fixed number of partitions keeps Spark from merging them.
    answers = counts.where("block is not null").select("block", "order", "bucket", "size", "answer")
    rows = blocks.withColumn("order", F.lit(0)).unionByName(answers, allowMissingColumns=True)
    parts = stored(rows.repartition(1 + n_blocks // BLOCKS_PER_TASK, "block").sortWithinPartitions("block", "order", "bucket").mapInArrow(score, schema),
                   "text-scores", partition_by=["part", "order"], version="v2")

    def weighted(n: int) -> DataFrame:
        """What the weights of contexts of ``n`` words add to the texts' scores. Stored for each order, to free the space it took."""
        wanted = parts.where(f"part = 'open' and order = {n}").select("block", "text", "context", "n")
        weights = parts.where(f"part = 'context' and order = {n}").groupBy("context").agg(F.sum("x").alias("x"), F.sum("share").alias("share"))
        weight = F.log10(F.col("x") / (1 - F.col("share") / SHARE))
        return stored(wanted.join(weights, "context").groupBy("block", "text").agg(F.sum(F.col("n") * weight).alias("more")), "backoff-weights")

    more = reduce(DataFrame.unionByName, [weighted(n) for n in range(1, order)], parts.select("block", "text", F.lit(0.0).alias("more")).limit(0))
    more = more.groupBy("block", "text").agg(F.sum("more").alias("more"))
    scored = parts.where("part = 'text'").select("id", "block", "text", "held", "n", "known", "x", "y").join(
        more, ["block", "text"], "left")
    return scored.select("id", F.col("held").alias("held_out"), F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"), F.col("x").alias("base_score"),
                         (F.col("y") + F.coalesce("more", F.lit(0.0))).alias("score"))
