"""Text languages, prefix trees and hard negatives against plain statements of their results."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlog.llm import languages, negatives, prefixes, queries

LETTERS = {"a": "abcdef", "b": "abcxyz", "c": "ghiéöß"}


def invented(pick, lang, n):
    """Words of an invented language, some of which two languages share."""
    return " ".join("".join(pick.choice(LETTERS[lang]) for _ in range(pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def tagged(spark):
    pick = random.Random(2)
    rows = [(i, invented(pick, lang, pick.randint(3, 80)), lang) for i in range(300) for lang in [pick.choice("aaabc")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # The odd rows have no label, so nothing is learned from them.
    odd = [(1000, None, None), (1001, "", None), (1002, " 12 - \n", None), (1003, f"{invented(pick, 'b', 30)} {invented(pick, 'c', 20)}", None),
           (1004, invented(pick, "c", 30_000), None), (1005, "É", None), (1006, "g" * 3000, None), (1007, "́", None)]
    model = languages.train_tagger(docs, F.col("doc_id") % 4 > 0)
    found = languages.tag_languages(docs.unionByName(spark.createDataFrame(odd, docs.schema)), model).collect()
    return rows, {r["id"]: r for r in found}, model


def test_languages_of_new_texts(tagged):
    rows, found, _ = tagged
    held_out = [found[i]["language"] == lang for i, _, lang in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.97
    assert [found[i]["language"] for i in (1000, 1001, 1002, 1007)] == ["und"] * 4 and found[1000]["score"] == 0
    assert found[1004]["language"] == "c" and sum(r["words"] for r in found[1004]["runs"]) == 30_000
    assert {found[1005]["language"], found[1006]["language"]} <= {"a", "b", "c"}


def test_languages_change_within_a_text(tagged):
    runs = tagged[1][1003]["runs"]
    assert [r["lang"] for r in runs] == ["b", "c"] and abs(runs[0]["words"] - 30) <= 1 and sum(r["words"] for r in runs) == 50


def test_word_chances_match_a_plain_chain():
    rng = np.random.default_rng(4)
    moves, sizes = rng.random((3, 3)), [1, 5, 2, 40, 1]
    scores = rng.random((sum(sizes), 3)) ** 3 + 1e-6
    first = np.isin(np.arange(len(scores)), np.cumsum([0, *sizes[:-1]]))
    found = languages.word_chances(scores, moves, first)[0]
    for part, chances in zip(np.split(scores, np.cumsum(sizes)[:-1]), np.split(found, np.cumsum(sizes)[:-1])):
        # The sum over all sequences of languages, as a product of matrices with one word's language fixed.
        for i in range(len(part)):
            wanted = []
            for lang in range(3):
                state = np.ones(3)
                for j, s in enumerate(part):
                    state = (moves.T @ state if j else state) * (s * (np.arange(3) == lang) if j == i else s)
                wanted.append(state.sum())
            assert np.allclose(chances[i], np.array(wanted) / sum(wanted))


def test_texts_without_labels_have_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (1, None, "a")], "doc_id long, text string, lang string")
    assert languages.train_tagger(docs, F.lit(True)) is None
    assert [r[1:3] for r in languages.tag_languages(docs, None).collect()] == [("und", 0.0)] * 2


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((i, d == len(turns)))
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return Counter((min(m)[0], len(n), min(members[n[:-1]])[0] if n else None, len(m), len(children[n]), *below(n),
                    sha256(",".join(str(i) for i, ends in sorted(m) if ends).encode()).hexdigest()) for n, m in list(members.items()))


@pytest.mark.parametrize("cells, least_rows", [(1 << 20, 16), (200, 2)])
def test_prefix_tree(spark, monkeypatch, cells, least_rows):
    # The second case merges in many ranges and on several levels. The turns are made up.
    monkeypatch.setattr(prefixes, "CELLS", cells)
    monkeypatch.setattr(prefixes, "LEAST_ROWS", least_rows)
    pick = random.Random(3)
    turn = lambda: (pick.choice(["user", "assistant", None]), pick.choice(["a", "bb", None, "", "ccc"]))
    known = [[turn() for _ in range(pick.choice([0, 1, 2, 3, 4, 9]))] for _ in range(60)]
    rows = [(i, pick.choice(known)[:pick.randint(0, 9)]) for i in range(300)] + [(i, known[5]) for i in range(900, 990)] + [(9000, None), (9000, None)]
    table = spark.createDataFrame(rows + [(None, known[0])], "conv_id long, turns array<struct<role: string, text: string>>")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = queries.prefix_digests(table.repartition(3)).select(*names).collect()
    assert Counter(map(tuple, found)) == plain_tree(rows)
    assert queries.prefix_digests(table.limit(0)).count() == 0


def plain_negatives(rows):
    rows = [(i, c, [int(np.floor(256 * x)) for x in v]) for i, c, v in rows if None not in (i, c, v) and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = Counter()
    for anchor in {r[0] for r in rows if r[0] % 50 == 0}:
        _, label, vector = min(r for r in rows if r[0] == anchor)
        others = sorted((-score(vector, v), i, c) for i, c, v in rows if i != anchor)
        for p, i, _ in [r for r in others if r[2] == label][:5]:
            fitting = [r for r in others if r[2] != label and -50 * p <= -100 * r[0] <= -95 * p]
            out.update((anchor, i, k, r[1], -p, -r[0]) for k, r in enumerate(fitting[:3], 1))
    return out


def test_hard_negatives(spark, monkeypatch):
    for name, value in (("LEAF", 30), ("SPLITS", 4), ("BLOCK", 16), ("QUERIES", 3)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(0, 4)), (centres[rng.integers(0, 6)] + 0.2 * rng.normal(size=8)).tolist()) for i in range(500)]
    same = rows[100][2]
    rows += [(i, i % 3, same) for i in range(501, 600)] + [(600, None, same), (650, 1, None), (700, 1, [None] * 8), (750, 1, [float("nan")] * 8),
                                                         (800, 2, [float("inf")] * 8), (None, 1, same), (850, 1, same[:5]), (900, 3, []), (100, *rows[100][1:])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = Counter(map(tuple, queries.mined_negatives(table.repartition(5)).collect()))
    assert found == plain_negatives(rows) and len(found) > 50
    assert queries.mined_negatives(table.limit(0)).count() == 0


def test_searches_leave_out_leaves(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(40, 6)) * 50, 50, 0) + rng.normal(size=(2000, 6))
    tree = negatives.plant(vectors[::4], float(np.sqrt((vectors**2).sum(1).max())), 2)
    leaf, ranges = negatives.assign(tree, vectors)
    tree.nearest.update({n: r[0] for n, r in ranges.items()})
    tree.farthest.update({n: r[1] for n, r in ranges.items()})
    scores = vectors @ vectors[::50].T
    high = np.sort(scores, 0)[-1]
    low = np.sort(scores, 0)[-10]
    visits = negatives.leaves_to_visit(tree, vectors[::50], low, high)
    wanted = {(leaf[i], q) for i, q in zip(*np.nonzero((scores >= low) & (scores <= high)))}
    visited = {(x, q) for x, own in visits.items() for q in own}
    assert wanted <= visited and len(visited) < 0.5 * 40 * len(np.unique(leaf))
