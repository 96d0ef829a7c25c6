"""Quality grades of texts: ordinal regression on hashed features of their words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.words import hash_words, split_words, text_slices

BUCKETS = 1 << 18


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every feature present in ``texts``, once per row.

    Features are the bare lower-case words, the shapes of words with other characters than letters, and how often
    the text repeats its words, in tenths.
    """
    rows, codes, words = split_words(texts, lower=False)
    bare = hash_words(pc.utf8_lower(pc.replace_substring_regex(words, r"[^\p{L}\p{N}]+", "")))
    shapes = words
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"\p{L}*[\p{Ll}\p{Lo}]\p{L}*", "a"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shapes = hash_words(shapes) ^ np.uint64(0x9E3779B97F4A7C15)
    pairs = np.unique(rows.astype(np.int64) << 32 | codes)
    rows_once, codes_once = pairs >> 32, pairs & 0xFFFFFFFF
    total, distinct = np.bincount(rows, minlength=len(texts)), np.bincount(rows_once, minlength=len(texts))
    variety = (10 * distinct // np.maximum(total, 1)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    where = np.concatenate([rows_once, rows_once, np.arange(len(texts))])
    what = np.concatenate([bare[codes_once], shapes[codes_once], variety]) % np.uint64(BUCKETS)
    both = np.unique(where.astype(np.int64) * BUCKETS + what.astype(np.int64))
    return both // BUCKETS, both % BUCKETS


def fit_ordinal(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_grades: int, least_docs: int = 20,
                penalty: float = 2e-4, steps: int = 250, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights per bucket and rising thresholds of a cumulative-link model, P(grade <= k) = logistic(t[k] - w.x).

    All grades share the weights. Buckets in fewer than ``least_docs`` texts keep weight 0. The steps are Adam's.
    """
    used = np.flatnonzero(np.bincount(features, minlength=BUCKETS) >= least_docs)
    index = np.full(BUCKETS, -1)
    index[used] = np.arange(len(used))
    keep = index[features] >= 0
    rows, columns, n = rows[keep], index[features[keep]], len(grades)
    share = np.array([(grades <= k).mean() for k in range(n_grades - 1)]).clip(0.01, 0.99)
    start = np.log(share / (1 - share))
    # The thresholds are the first one and the logarithms of the gaps between them, which keeps them in order.
    theta = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))

    def thresholds() -> np.ndarray:
        rest = theta[len(used):]
        return np.cumsum(np.concatenate([rest[:1], np.exp(rest[1:])]))

    for step in range(1, steps + 1):
        score = np.bincount(rows, theta[columns], n)
        t = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        upper, lower = logistic(t[grades + 1] - score), logistic(t[grades] - score)
        chance = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = (up - down) / n
        by_threshold = np.array([(-up[grades == k].sum() + down[grades == k + 1].sum()) / n for k in range(n_grades - 1)])
        tail = np.cumsum(by_threshold[::-1])[::-1]
        grad = np.concatenate([np.bincount(columns, by_score[rows], len(used)) + penalty * theta[:len(used)],
                               tail[:1], tail[1:] * np.exp(theta[len(used) + 1:])])
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = theta[:len(used)]
    return weights, thresholds()


def train_grader(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 grade_col: str = "grade", n_grades: int = 3, sample_rows: int = 6000) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit the model on at most ``sample_rows`` rated texts, chosen by the hash of their ids.

    Only the features of these texts are brought to the driver, so its memory is bounded. Null ids and grades are left
    out, and an id with several grades counts with its lowest. Returns None if there are no rated texts.
    """
    rated = (ratings.select(F.col(id_col).alias("id"), F.col(grade_col).alias("grade")).dropna()
             .groupBy("id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def run(batches):
        for batch in text_slices(batches, "text"):
            rows, features = text_features(batch.column("text"))
            cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
            parts = [part.astype("<i4").tobytes() for part in np.split(features, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(parts, pa.binary())], ["grade", "features"])

    texts = docs.select(F.col(id_col).alias("id"), F.make_valid_utf8(F.col(text_col).cast("string")).alias("text"))
    found = texts.join(F.broadcast(rated), "id").select(F.col("grade").cast("int"), "text").mapInArrow(
        run, "grade int, features binary").collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["grade"], bytes(r["features"])))  # the sums don't depend on the order of arrival
    sizes = [len(r["features"]) // 4 for r in found]
    features = np.frombuffer(b"".join(r["features"] for r in found), "<i4")
    return fit_ordinal(np.repeat(np.arange(len(found)), sizes), features, np.array([r["grade"] for r in found]), n_grades)


def grade_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, text_col: str = "text",
                into: str = "grading") -> DataFrame:
    """Each row of ``docs`` with a struct ``into``: ``expected``, the expected grade, and ``tails``, the chances
    of reaching grade 1, 2 and so on.

    Null and empty texts are graded like a text without words. Without a model both are null. A column named
    ``into`` is replaced.
    """
    rest = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != into])
    if model is None:
        return rest.withColumn(into, F.lit(None).cast("struct<expected: double, tails: array<double>>"))
    weights, thresholds = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]

    def run(batches):
        for batch in text_slices(batches, "__text"):
            rows, features = text_features(batch.column("__text"))
            score = np.bincount(rows, weights.value[features], batch.num_rows)
            tails = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -700, 700)))
            lists = pa.ListArray.from_arrays(np.arange(0, tails.size + 1, tails.shape[1], dtype=np.int32), tails.ravel())
            result = pa.StructArray.from_arrays([pa.array(tails.sum(1)), lists], ["expected", "tails"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], result], [*batch.schema.names[:-1], into])

    source = rest.withColumn("__text", F.make_valid_utf8(F.coalesce(docs[text_col].cast("string"), F.lit(""))))
    schema = rest.withColumn(into, F.lit(None).cast("struct<expected: double, tails: array<double>>")).schema
    return source.mapInArrow(run, schema)
