"""Text quality rules with robust multivariate outliers, in DataFrame functions only."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

GAPS = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 5

PRIOR_WORDS = 100
"""Rates are taken as if each text had so many typical words more, so that short texts vary no more than long ones."""

LEAST_SPREAD = (0.05, 0.027, 0.027, 0.08)
"""The least standard deviations of word length, symbols, repeated lines and repeated words within a group.

Most texts have none of the last three, so their spread among typical texts is often zero. One symbol
or one repeated line of usual length is no outlier yet, many are.
"""

PRIOR_TEXTS = 20
"""A group's covariance is taken as if so many texts more had the usual one of its language, and a language's likewise."""

START_PARTS = (0.75, 0.5, 0.25)
"""Parts of a group's values whose shortest intervals are the starts of the search for its bulk."""

MEDIAN_SQUARE = 3.357
"""Median of the chi-squared distribution with four degrees of freedom, one for each statistic."""

CUTOFF = 18.47
"""The same distribution's 99.9 % quantile."""


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and
    ``n_repeat_words`` of their texts; null texts have none of each.

    Repeated words are those in any window of five words that occurs twice or more in the text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    split = docs.select(
        *kept, F.filter(F.split(text, GAPS), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    starts = F.when(F.size("words") >= REPEAT_WORDS, F.sequence(F.lit(0), F.size("words") - REPEAT_WORDS))
    window = lambda i: F.xxhash64(*[F.col("words")[i + k] for k in range(REPEAT_WORDS)])
    hashed = split.select(
        *kept, "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, window).alias("windows"))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("ordered", F.when(repeated, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("ordered", lambda x, k: F.get("ordered", k - 1)["h"].eqNullSafe(x["h"])
                     | F.get("ordered", k + 1)["h"].eqNullSafe(x["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n")),
        lambda done, i: F.struct((i + REPEAT_WORDS).alias("stop"),
                                 (done["n"] + i + REPEAT_WORDS - F.greatest(done["stop"], i)).alias("n")))
    return ordered.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")).drop("windows", "ordered")


def _statistics() -> list[Column]:
    rate = lambda name: F.sqrt(F.col(name) / (F.col("n_words") + PRIOR_WORDS))
    length = (F.col("word_chars") + 5 * PRIOR_WORDS) / (F.col("n_words") + PRIOR_WORDS)
    return [length.alias("x0"), rate("n_symbols").alias("x1"), rate("n_dup_lines").alias("x2"), rate("n_repeat_words").alias("x3")]


def _distance(rows: DataFrame, n: int) -> Column:
    """Squared Mahalanobis distance of x0, x1, ... from the means m0, m1, ..., by the Cholesky factor l_ij."""
    steps: list[Column] = []
    for i in range(n):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j, step in enumerate(steps):
            rest = rest - F.col(f"l{i}{j}") * step
        steps.append(rest / F.col(f"l{i}{i}"))
    return sum((s * s for s in steps[1:]), steps[0] * steps[0])


def _covariances(moments: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Covariances c_ij of each group and ``start``, from its ``size``, means m_i and mean products p_ij.

    They are drawn towards those within all groups that share the first key, and these towards those within all groups. The
    fewer rows a group has, the more it is drawn. Means stay the group's own.
    """
    pairs = [f"{i}{j}" for i in range(n) for j in range(i + 1)]
    own = moments.select(*keys, "start", *[f"m{i}" for i in range(n)], (F.col("size") - 1).alias("free"), *[
        (F.col("size") * (F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}"))).alias(f"s{i}{j}") for i in range(n) for j in range(i + 1)])
    sums = [F.sum(c).alias(c) for c in ["free", *[f"s{p}" for p in pairs]]]
    drawn = lambda p, usual: (F.col(f"s{p}") + PRIOR_TEXTS * usual) / (F.col("free") + PRIOR_TEXTS)
    overall = own.groupBy("start").agg(*sums).select("start", *[(F.col(f"s{p}") / F.greatest("free", F.lit(1))).alias(f"o{p}") for p in pairs])
    wider = own.groupBy(F.col(keys[0]).alias("wider"), "start").agg(*sums).join(overall, "start").select(
        "wider", F.col("start").alias("from"), *[drawn(p, F.col(f"o{p}")).alias(f"w{p}") for p in pairs])
    return own.join(wider, F.col(keys[0]).eqNullSafe(F.col("wider")) & (F.col("start") == F.col("from"))).select(
        *keys, "start", *[f"m{i}" for i in range(n)], *[drawn(p, F.col(f"w{p}")).alias(f"c{p}") for p in pairs])


def _starts(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Centre m_i and spread l_ii of each group from which its searches ``start``.

    For each part in ``START_PARTS``, they are the middle and width of the shortest interval that holds this part of the
    group's values. Unlike the median, it stays with the bulk where many outliers lie on one side.
    """
    steps = 20
    grid = [k / steps for k in range(steps + 1)]
    values = rows.groupBy(*keys).agg(*[F.percentile_approx(f"x{i}", grid, 1000).alias(f"q{i}") for i in range(n)])

    def shortest(i: int, held: int) -> Column:
        q = F.col(f"q{i}")
        ends = F.transform(F.sequence(F.lit(0), F.lit(steps - held)), lambda k: F.struct(
            (F.get(q, k + held) - F.get(q, k)).cast("double").alias("width"), ((F.get(q, k + held) + F.get(q, k)) / 2).cast("double").alias("middle")))
        return F.array_min(ends)

    starts = [F.struct(F.lit(number).alias("start"), *[shortest(i, round(part * steps)).alias(f"d{i}") for i in range(n)],
                       F.lit(2 * NormalDist().inv_cdf((1 + part) / 2)).alias("usual")) for number, part in enumerate(START_PARTS)]
    return values.select(*keys, F.inline(F.array(*starts))).select(
        *keys, "start", *[F.col(f"d{i}.middle").alias(f"m{i}") for i in range(n)],
        *[F.greatest(F.col(f"d{i}.width") / F.col("usual"), F.lit(LEAST_SPREAD[i])).alias(f"l{i}{i}") for i in range(n)],
        *[F.lit(0.0).alias(f"l{i}{j}") for i in range(n) for j in range(i)])


def _least_determinant(fits: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Of each group's fits, the one whose covariance has the smallest determinant; ties go to the first start."""
    size = sum((F.log(f"l{i}{i}") for i in range(1, n)), F.log("l00"))
    columns = [c for c in fits.columns if c not in (*keys, "start")]
    best = fits.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.struct(size, F.col("start"))).alias("best"))
    return best.select(*keys, F.lit(0).alias("start"), "best.*")


def _factor(covariances: DataFrame, n: int) -> DataFrame:
    """Cholesky factor l_ij of each group's covariance matrix c_ij."""
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            floor = LEAST_SPREAD[i]**2
            covariances = covariances.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j else rest / F.col(f"l{j}{j}"))
    return covariances.drop(*[f"c{i}{j}" for i in range(n) for j in range(i + 1)])


def robust_distances(rows: DataFrame, keys: list[str], n: int, share: float = 0.75, steps: int = 4) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance of x0 to x(n-1) from the bulk of the row's group.

    Mean and covariance are those of the ``share`` of rows for which the covariance has the smallest determinant. The
    search begins at several starts and repeats concentration steps: estimate from the nearest rows, then measure all
    rows again. After two steps only the start with the smallest determinant goes on. Small groups borrow part of their
    covariance from groups with the same first key. Distances are scaled so that their median is that of normal data. Only
    sums and quantiles per group are shuffled.
    """
    same = lambda a, b, on: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in on]
    searches = [*keys, "start"]

    def attach(table: DataFrame) -> DataFrame:
        joined = rows.alias("r").join(table.alias("s"), same("r", "s", keys))
        return joined.select("r.*", *[F.col(f"s.{c}") for c in table.columns if c not in keys])

    fit = stored(_starts(rows, keys, n), "outlier-start")
    for step in range(steps):
        measured = attach(fit).withColumn("distance", _distance(rows, n))
        limit = measured.groupBy(*searches).agg(F.percentile_approx("distance", share).alias("limit"))
        near = measured.alias("r").join(limit.alias("s"), same("r", "s", searches)).where("distance <= limit").select("r.*")
        moments = near.groupBy(*searches).agg(
            F.count("*").alias("size"),
            *[F.avg(f"x{i}").alias(f"m{i}") for i in range(n)],
            *[F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in range(n) for j in range(i + 1)])
        fit = _factor(_covariances(stored(moments, "outlier-moments"), keys, n), n)
        fit = stored(_least_determinant(fit, keys, n) if step == min(1, steps - 1) else fit, "outlier-fit")
    measured = attach(fit).withColumn("distance", _distance(rows, n))
    scale = measured.groupBy(*keys).agg(F.percentile_approx("distance", 0.5).alias("median"))
    scaled = F.col("distance") * MEDIAN_SQUARE / F.greatest(F.lit(MEDIAN_SQUARE), F.col("median"))
    return measured.alias("r").join(scale.alias("s"), same("r", "s", keys)).select(
        *[F.col(f"r.{c}") for c in rows.columns], scaled.alias("distance"))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """One row per row of ``docs``: ``id``, the counts of ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    Texts with fewer than 10 words, or with over a fifth of their words repeated, fail the base rules. Others are
    kept unless their word length, symbols, repeated lines and repeated words together lie further than ``cutoff`` from
    the bulk of the texts of their language and source. Texts that fail aren't used for the estimate. Languages and
    sources may be null. The fewer texts a source has in a language, the more the usual spread within that language counts.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                        F.col(text_col).alias("text"))
    counted = text_statistics(named).withColumn("base_failed", (F.col("n_words") < 10)
                                                | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    counted = stored(counted.select("*", *_statistics()), "text-statistics")
    judged = robust_distances(counted.where("not base_failed"), ["lang", "source"], 4).withColumn("kept", F.col("distance") <= cutoff)
    failed = counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    return judged.select(*columns).unionByName(failed.select(*columns))
