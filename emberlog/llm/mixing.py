"""Mix sources to target weights by systematic sampling, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

WORD = "[^\\\\x20\\\\x09-\\\\x0D]+"
ROWS_PER_RUN = 50_000
"""Documents numbered together in one window; a source of any size is cut into runs of about this many."""


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source, for rows of ``source``, ``weight`` and ``source_size``.

    Targets follow the weights and add up to ``share`` times all words. None exceeds ``most`` times its source's
    size: the excess goes to the others by weight, until none is above.
    """
    # With a common level, source i gets min(most * size, weight * level). Sources reach their limit in the order
    # of limit / weight, so the level follows from the sums over the sources before and after each one.
    order = Window.orderBy("full_at", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = Window.partitionBy()
    levels = (sizes.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("rest", share * F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("level", F.col("rest") / F.sum("weight").over(after)))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(total)
    return levels.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))).select(
        "source", "weight", "source_size", "target")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """``id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of each document.

    Sources take ``weights`` in turn, in the order of their names' code points with null last. Each document of a source
    is expected ``target / source_size`` times. Expected copies are summed along the source in the order of size,
    one random offset is added, and a document is emitted once per whole number that its sum crosses: every
    document gets the expected number rounded up or down, and short and long ones get their share alike.
    The offset depends on the seed and the source, ties are broken by the hash of the id, and rows equal in all of
    these are alike, so reruns agree. Null texts have size 0 and may be copied like others.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(
        F.expr(f"regexp_count(cast(`{text_col}` as string), '{WORD}')"), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized.withColumn("tie", F.xxhash64("id", F.lit(seed))), "document-sizes")

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = stored(source_targets(totals.withColumn("weight", weight), share, most), "source-targets")

    # A source is cut into runs by size and tie, so no window holds a whole source: sizes in steps of an eighth of
    # their power of two, each step into as many parts as its rows need.
    step = F.floor(8 * F.log2(F.col("size") + 1))
    counts = sized.groupBy("source", step.alias("step")).agg(F.ceil(F.count("*") / ROWS_PER_RUN).alias("parts"))
    stepped = sized.withColumn("step", step)
    same = stepped["source"].eqNullSafe(counts["source"]) & (stepped["step"] == counts["step"])
    runs = stepped.join(counts, same).select(stepped["*"], F.pmod("tie", "parts").alias("part"))
    before = Window.partitionBy("source").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.groupBy("source", "step", "part").count().withColumn("ahead", F.coalesce(F.sum("count").over(before), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("source", "step", "part").orderBy("size", "tie", "id"))
    ranked = runs.withColumn("rank", rank)
    same = (ranked["source"].eqNullSafe(offsets["source"]) & (ranked["step"] == offsets["step"]) & (ranked["part"] == offsets["part"]))
    placed = ranked.join(offsets, same).select("id", ranked["source"], "size", (F.col("ahead") + F.col("rank")).alias("place"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    start = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col("place") * F.col("rate") + start) - F.floor((F.col("place") - 1) * F.col("rate") + start)
    return (placed.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("rate", rate).select("id", "source", "size", "source_size", "target", copies.cast("int").alias("copies")))
