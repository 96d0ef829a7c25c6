"""Benchmark passages in documents: a prefix-filtered join with exact checks, in DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

GAPS = "[\\x00-/:-@\\[-`{-\\x7F]+"
"""What lies between words: ASCII characters other than letters and digits."""

BROADCAST_ROWS = 1_000_000
"""Tables of numbers up to this size (some 30 MB) are sent to every executor; larger ones are joined by shuffling."""

PREFIX_WORDS = 4
"""Words of the shingles that documents and items are joined by. Shorter items are joined whole."""


def _split(text: Column) -> Column:
    """Words of a text. An empty string stands first or last where the text starts or ends with a gap."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), GAPS)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _small(numbers: DataFrame) -> DataFrame:
    """A table of numbers only, marked for broadcasting if it has few rows."""
    return F.broadcast(numbers) if numbers.count() <= BROADCAST_ROWS else numbers


def _shingles(words: Column, size: int) -> Column:
    """Position ``at`` and hash ``key`` of each run of ``size`` words."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(*[words[i + k] for k in range(size)]).alias("key")))


def _lower_words(text: Column) -> Column:
    """Words in lower case, as a generator: its result is computed once per text, however often later steps refer to it."""
    return F.explode(F.array(F.transform(_split(text), F.lower)))


def _benchmark(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct item texts as words, with the ids that share them and the sizes of their windows and shingles."""
    words = F.filter(_split(_ascii_lower(F.col(text_col).cast("string"))), lambda w: w != "")
    grouped = (items.select(F.col(item_col).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
               .groupBy("words").agg(F.collect_set("item").alias("items")))
    return stored(grouped.select(F.monotonically_increasing_id().alias("entry"), "items", "words",
                                 F.least(F.size("words"), F.lit(window)).alias("span"),
                                 F.least(F.size("words"), F.lit(min(window, PREFIX_WORDS))).alias("prefix")), "benchmark-items")


def _anchors(occurrences: DataFrame, bench: DataFrame) -> DataFrame:
    """For every window of every item, its rarest shingle over all documents: the prefix that a document must share."""
    lowered = bench.select("entry", "span", "prefix", F.size("words").alias("n"), F.explode(F.array(F.transform("words", F.lower))).alias("w"))
    own = F.coalesce(*[F.when(F.col("prefix") == size, _shingles(F.col("w"), size)) for size in range(1, PREFIX_WORDS + 1)])
    tokens = stored(lowered.select("entry", "span", "prefix", "n", F.inline(own)), "benchmark-shingles")
    counts = occurrences.join(_small(tokens.select("key").distinct()), "key").groupBy("key").count()
    # A shingle that no document has rules out all its windows: they keep it as their rarest, and are dropped.
    rated = tokens.join(counts, "key", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") + F.col("prefix") - F.col("span")), F.least("at", F.col("n") - F.col("span")))
    rarest = (rated.withColumn("start", F.explode(starts)).groupBy("entry", "start")
              .agg(F.min(F.struct("count", "key", "at")).alias("r")))
    return rarest.where("r.count > 0").select("r.key", "entry", F.col("r.at").alias("item_at")).distinct()


def mark_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                       into: str = "contamination") -> DataFrame:
    """Each row of ``docs`` with a struct ``into``: ``n_words``, ``hits`` (word positions inside any occurrence of a
    benchmark window) and ``items`` (ids of the items with occurring windows, in string order).

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Words are runs of
    letters, digits and non-ASCII characters, with A to Z lower-cased. Each window is looked up by that of its shingles of
    up to four words which is rarest over all documents. The alignments this gives are then compared word by word, within
    the bounds of the text and only as far as windows around the shared shingles reach. Null texts have no words. Items without words match nothing, and items with a null id mark words
    but aren't listed. Rows that share an id are each judged on their own text. A column named ``into`` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != into]
    key, body, words, hits, other, cases = (f"{into}__{part}" for part in ("id", "text", "words", "hits", "other", "cases"))
    rows = docs.select(*columns, F.col(id_col).alias(key), F.col(text_col).cast("string").alias(body))
    bench = _benchmark(items, item_col, item_text_col, window)
    sizes = sorted(r["prefix"] for r in bench.select("prefix").distinct().collect())  # at most four
    split = docs.select(F.col(id_col).alias("id"), _lower_words(F.col(text_col)).alias("w"))
    shingles = [_shingles(F.col("w"), size) for size in sizes or [1]]
    placed = split.select("id", F.inline(F.concat(*shingles)))
    anchors = stored(_anchors(placed.select("key"), bench), "benchmark-anchors")
    shifts = (placed.join(_small(anchors), "key").groupBy("id", "entry", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.min("item_at").alias("first"), F.max("item_at").alias("last")))
    # Of the item, only what windows around the shared shingles can cover goes to the document.
    skipped = F.greatest(F.lit(0), F.col("first") + F.col("prefix") - F.col("span"))
    near = F.slice("words", skipped + 1, F.col("last") + F.col("span") - skipped)
    found = (shifts.join(bench, "entry").groupBy(F.col("id").alias(other))
             .agg(F.collect_list(F.struct((F.col("shift") + skipped).alias("shift"), near.alias("words"), "span", "items")).alias(cases)))

    def starts(case: Column) -> Column:
        """Starts in the document of the item's windows that occur at this alignment."""
        first = F.greatest(F.lit(0), -case["shift"])
        last = F.least(F.size(case["words"]), F.size(words) - case["shift"]) - case["span"]
        places = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            F.filter(places, lambda k: F.slice(words, case["shift"] + k + 1, case["span"])
                     == F.slice(case["words"], k + 1, case["span"])),
            lambda k: k + case["shift"])

    # Only texts with a candidate are compared, so only they need lower-casing. Going through explode() keeps later filters
    # on the result from splitting the text again for every position.
    comparable = F.when(F.col(cases).isNull(), F.col(body)).otherwise(_ascii_lower(F.col(body)))
    joined = rows.join(found, rows[key].eqNullSafe(found[other]), "left").select(
        *columns, cases, F.explode(F.array(_split(comparable))).alias(words))
    checked = joined.select(*columns, words, F.filter(F.transform(cases, lambda c: F.struct(
        starts(c).alias("starts"), c["span"].alias("span"), c["items"].alias("items"))),
        lambda c: F.size(c["starts"]) > 0).alias(hits))
    places = F.array_distinct(F.flatten(F.transform(hits, lambda c: F.flatten(F.transform(
        c["starts"], lambda s: F.sequence(s, s + c["span"] - 1))))))
    before = (F.element_at(words, 1) == "").cast("int")  # a text that starts with a gap has an empty string first
    after = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    result = F.struct(
        (F.size(words) - before - after).cast("long").alias("n_words"),
        F.coalesce(F.array_sort(F.transform(places, lambda p: p - before)), F.array().cast("array<int>")).alias("hits"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda c: c["items"])))),
                   F.array().cast("array<string>")).alias("items"))
    return checked.select(*columns, result.alias(into))
