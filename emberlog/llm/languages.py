"""Languages of texts, word by word: a linear-chain conditional random field over letter sequences and word lists."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.words import split_words, text_slices

BUCKETS = 1 << 17
"""Features of letter sequences share this many weights per language."""

LONGEST = 4
"""Letters of the longest sequences. The marks around a word count, so sequences at its ends are its affixes."""

RUN = 12
"""Words in a row that are taken from a text to learn from."""

UNKNOWN = "und"
"""The language of texts without letters."""


class Tagger(NamedTuple):
    """A fitted model: weights of letter sequences, of being in a language's word list, and of moves between languages.

    ``lexicon`` holds the sorted hashes of all listed words, ``listed`` the languages in whose list each one is.
    """

    languages: list[str]
    weights: np.ndarray
    lists: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray
    listed: np.ndarray


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and word code of every word, and the distinct words in lower case. Words are runs of letters and their marks."""
    rows, codes, words = split_words(pc.replace_substring_regex(texts, r"[^\p{L}\p{M}]+", " "), lower=False)
    real = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)[codes]
    return rows[real], codes[real], pc.utf8_lower(words)


def letter_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all letters in a row, where each word begins, and a hash of each word.

    A letter's features are the sequences of up to ``LONGEST`` letters that begin with it. Those that would leave the word are
    ``BUCKETS``, which has no weight.
    """
    text = "".join(f"\x02{w}\x03" for w in words.to_pylist())
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero(letters == 2)
    sizes = np.diff(np.append(starts, len(letters)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(letters))
    found = np.full((LONGEST, len(letters)), BUCKETS, np.int32)
    mixed = np.zeros(len(letters), np.uint64)
    for n in range(LONGEST):
        size = len(letters) - n
        mixed = (mixed[:size] ^ letters[n:]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        np.copyto(found[n, :size], (mixed >> np.uint64(8)) % np.uint64(BUCKETS), where=left[:size] > n, casting="unsafe")
    powers = np.cumprod(np.full(sizes.max(initial=1), 0x9FB21C651E98DF25, np.uint64))
    return found, starts, np.add.reduceat(letters * powers[left - 1], starts) if len(starts) else powers[:0]


def listed_words(hashes: np.ndarray, lexicon: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which languages list each word."""
    if not len(lexicon):
        return np.zeros((len(hashes), listed.shape[1]))
    place = np.searchsorted(lexicon, hashes).clip(max=len(lexicon) - 1)
    return listed[place] * (lexicon[place] == hashes)[:, None]


def word_scores(features: np.ndarray, starts: np.ndarray, listed: np.ndarray, weights: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """How well each word fits each language, the best one having 1."""
    scores = np.stack([np.add.reduceat(sum(w[f] for f in features), starts) for w in np.ascontiguousarray(weights.T)], 1) + listed @ lists
    return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -40))


def words_fit(words: pa.Array, model: Tagger) -> np.ndarray:
    """``word_scores`` of new words."""
    features, starts, hashes = letter_features(words)
    return word_scores(features, starts, listed_words(hashes, model.lexicon, model.listed), model.weights, model.lists)


def messages(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How likely each language is at each word given all words up to it, in proportion; ``first`` marks where texts begin.

    The words are cut into about as many pieces as each has words. All pieces advance together: once from every language, to find
    what each piece makes of any beginning, then again from their true beginnings. A long text takes no more steps than many
    short ones.
    """
    n, k = scores.shape
    size = max(1, int(np.sqrt(n)))
    pieces = -(-n // size)
    blank = size * pieces - n
    score = np.ascontiguousarray(np.concatenate([scores, np.ones((blank, k))]).reshape(pieces, size, k).transpose(1, 2, 0))
    begins = np.ascontiguousarray(np.concatenate([first, np.zeros(blank, bool)]).reshape(pieces, size).T)

    def walk(state: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """``state``: a language's share by language, beginning and piece."""
        for i in range(size):
            moved = (moves.T @ state.reshape(k, -1)).reshape(state.shape)
            if begins[i].any():
                moved = np.where(begins[i], state.sum(0), moved)
            state = moved * score[i][:, None]
            if out is not None:
                out[i] = state[:, 0]
            if i % 8 == 7:
                state /= state.sum((0, 1))
        return state

    whole = walk(np.repeat(np.eye(k)[:, :, None], pieces, 2))
    state = np.ones((k, 1, pieces))
    for p in range(1, pieces):
        state[:, 0, p] = whole[:, :, p - 1] @ state[:, 0, p - 1]
        state[:, 0, p] /= state[:, 0, p].sum()
    out = np.empty((size, k, pieces))
    walk(state, out)
    return out.transpose(2, 0, 1).reshape(-1, k)[:n]


def word_chances(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances of each language at each word given its whole text, with the messages from before and from behind."""
    last = np.append(first[1:], True)
    before = messages(scores, moves, first)
    behind = messages(scores[::-1], moves.T, last[::-1])[::-1]
    both = before * behind / scores
    return both / both.sum(1, keepdims=True), before, behind


def fit_tagger(texts: list[tuple[str, str]], lexicon_words: int = 1000, steps: int = 40, rate: float = 0.1, penalty: float = 1e-6) -> Tagger:
    """Fit the model on runs of words, given as their language and the words.

    A language's word list holds the words found in most of its texts, in at least three. Three runs at a time, of any languages,
    make a text to learn from, so that the model sees where languages change. The steps are Adam's on the likelihood.
    """
    languages = sorted({lang for lang, _ in texts})
    runs = [(languages.index(lang), run) for lang, text in sorted(texts) for run in text.split("\n")]
    runs = [runs[i] for i in np.random.default_rng(1).permutation(len(runs))]
    rows, codes, words = letter_words(pa.array([run for _, run in runs], pa.string()))
    labels = np.array([lang for lang, _ in runs])[rows]
    first = np.concatenate([[True], np.diff(rows // 3) > 0])
    k = len(languages)

    features, starts, hashes = letter_features(words)
    seen = np.zeros((len(words), k))
    np.add.at(seen, tuple(np.unique(np.stack([codes, labels, rows]), axis=1)[:2]), 1)
    best = np.zeros((len(words), k), bool)
    for lang in range(k):
        top = np.argsort(-seen[:, lang], kind="stable")[:lexicon_words]
        best[top, lang] = seen[top, lang] >= 3
    keep = np.flatnonzero(best.any(1))
    keep = keep[np.argsort(hashes[keep])]
    lexicon, lists = hashes[keep], best[keep].astype(float)

    owner = np.repeat(np.arange(len(words)), np.diff(np.append(starts, features.shape[1])))
    used, features = np.unique(features, return_inverse=True)
    features, inside = features.reshape(LONGEST, -1), (used < BUCKETS)[:, None]
    listed, m = listed_words(hashes, lexicon, lists), len(used)
    theta = np.zeros((m + k + k, k))  # letter sequences, word lists, moves
    one, two = np.zeros_like(theta), np.zeros_like(theta)
    truth = np.eye(k)[labels]
    follows = np.flatnonzero(~first)
    moved = truth[follows - 1].T @ truth[follows]
    for step in range(1, steps + 1):
        moves = np.exp(theta[m + k:])
        scores = word_scores(features, starts, listed, theta[:m], theta[m:m + k])[codes]
        chances, before, behind = word_chances(scores, moves, first)
        pairs = before[follows - 1, :, None] * moves * behind[follows, None, :]
        expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        excess = np.stack([np.bincount(codes, c, len(words)) for c in (chances - truth).T], 1)
        letters = np.stack([sum(np.bincount(f, e[owner], m) for f in features) for e in excess.T], 1) * inside
        slope = np.concatenate([letters, listed.T @ excess, expected - moved]) / len(codes) + penalty * theta
        one, two = 0.9 * one + 0.1 * slope, 0.99 * two + 0.01 * slope**2
        theta -= rate * one / (1 - 0.9**step) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros((BUCKETS + 1, k))
    weights[used] = theta[:m]
    return Tagger(languages, weights, theta[m:m + k], np.exp(theta[m + k:]), lexicon, lists)


def train_tagger(docs: DataFrame, learn: Column, text_col: str = "text", lang_col: str = "lang", sample_texts: int = 1500,
                 runs: int = 3) -> Tagger | None:
    """Fit the model on at most ``sample_texts`` of the texts for which ``learn`` is true, about as many of each language.

    From each text come at most ``runs`` runs of ``RUN`` words, spread over its whole length; only these reach the driver. Texts are
    chosen by hash, so reruns agree. Null texts, texts without letters and those of no language are left out. Returns None if
    none is left.
    """
    known = docs.where(learn).select(F.make_valid_utf8(F.col(lang_col).cast("string")).alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    # A text's hash, spread from 0 to its language's size, is about its rank among the hashes.
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    spread = known.withColumn("rank", (F.xxhash64("text") / F.lit(2.0**64) + 0.5) * size)
    chosen = spread.where(F.col("rank") < 20 + 1.2 * sample_texts / len(sizes)).select("lang", "rank", F.make_valid_utf8("text").alias("text"))

    def cut(batches):
        for batch in text_slices(batches, "text"):
            rows, codes, words = letter_words(batch.column("text"))
            found, words = [], np.array(words.to_pylist(), object)
            for i, own in enumerate(np.split(codes, np.searchsorted(rows, np.arange(1, batch.num_rows)))):
                n = min(runs, -(-len(own) // RUN))
                begins = np.linspace(0, max(len(own) - RUN, 0), n).astype(int)
                found.append("\n".join(" ".join(words[own[b:b + RUN]]) for b in begins) or None)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("rank"), pa.array(found, pa.string())], ["lang", "rank", "words"])

    found = chosen.mapInArrow(cut, "lang string, rank double, words string").dropna().orderBy("rank", "lang", "words").limit(sample_texts).collect()
    return fit_tagger([(r["lang"], r["words"]) for r in found]) if found else None


def tag_languages(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``language``, ``score`` and ``runs``.

    ``runs`` tells the language of every word of the whole text, as lengths of runs of words with the same most likely language.
    ``language`` has the largest share of the words' chances, and ``score`` is that share. Texts that are null or have no letter are
    ``und`` with score 0, and so are all texts if there is no model. Invalid bytes count as signs between words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.make_valid_utf8(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))).alias("text"))
    if tagger is None:
        return texts.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                            F.array().cast("array<struct<lang: string, words: int>>").alias("runs"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def run(batches):
        model = Tagger(*shared.value)
        k, names = len(model.languages), pa.array([*model.languages, UNKNOWN])
        for batch in text_slices(batches, "text"):
            n = batch.num_rows
            rows, codes, words = letter_words(batch.column("text"))
            shares, lang, breaks = np.zeros((n, k)), np.empty(0, int), np.empty(0, int)
            if len(rows):
                scores = words_fit(words, model)[codes]
                first = np.concatenate([[True], np.diff(rows) > 0])
                chances = word_chances(scores, model.moves, first)[0]
                shares = np.stack([np.bincount(rows, c, n) for c in chances.T], 1) / np.maximum(np.bincount(rows, minlength=n), 1)[:, None]
                lang = chances.argmax(1)
                breaks = np.flatnonzero(first | np.concatenate([[True], np.diff(lang) != 0]))
            runs = pa.StructArray.from_arrays([names.take(pa.array(lang[breaks])), pa.array(np.diff(np.append(breaks, len(rows))).astype(np.int32))],
                                              ["lang", "words"])
            cuts = np.searchsorted(rows[breaks], np.arange(n + 1)).astype(np.int32)
            best = np.where(shares.any(1), shares.argmax(1), k)
            yield pa.RecordBatch.from_arrays([batch.column("id"), names.take(pa.array(best)), pa.array(shares.max(1).clip(0, 1)),
                                              pa.ListArray.from_arrays(cuts, runs)], ["id", "language", "score", "runs"])

    return texts.mapInArrow(run, f"id {kind}, language string, score double, runs array<struct<lang: string, words: int>>")
