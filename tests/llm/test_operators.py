"""Parts of the operators that the queries' results don't show."""

import re
from collections import Counter
from math import log10

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from emberlog.llm.chat import canonical_turns
from emberlog.llm.decontamination import mark_contamination
from emberlog.llm.licenses import scan_licenses
from emberlog.llm.ngrams import score_texts
from emberlog.llm.outliers import judge_texts, robust_distances
from emberlog.llm.passages import repeated_windows
from emberlog.llm.pseudonyms import pseudonymise, replace_values, restore_values
from emberlog.llm.quality import grade_texts, train_grader
from emberlog.llm.simhash import one_per_group

KEY = b"test"


def test_pseudonyms_are_valid_linked_and_reversible():
    # All values are made up; the card number, the IBAN and the address are the usual documentation examples.
    text = ("Pay 4111 1111 1111 1111 or 4111111111111111, DE89 3704 0044 0532 0130 00; call +1 (427) 555-5262 or 427-555-5262, "
            "ann.24@mail4.example.com ANN.24@MAIL4.EXAMPLE.COM, 192.0.2.7, born 1980-02-29 or 29.02.1980, token = \"8ef5f278dec875d2b96f\"")
    new, spans = replace_values(text, KEY)
    values = [new[a:a + n] for _, a, n in spans]
    assert Counter(k for k, *_ in spans) == {"card": 2, "iban": 1, "phone": 2, "email": 2, "ip": 1, "date": 2, "secret": 1}
    assert re.sub(r"\d", "", values[0]) == "   " and values[0].replace(" ", "") == values[1] != "4111111111111111"
    assert re.sub(r"\D", "", values[3])[1:] == values[4].replace("-", "") and values[5].upper() == values[6]
    year, month, day = values[8].split("-")
    assert values[9] == f"{day}.{month}.{year}"
    assert replace_values(new, KEY, back=True)[0] == text
    assert replace_values(text, b"other")[0] != new


@pytest.mark.parametrize("text, found", [
    ("4111 1111 1111 1111 12/27", ["card"]), ("4111111111111111 123", ["card"]), ("qty 12 4111111111111111", ["card"]),
    ("4111111111111111 192.0.2.7", ["card", "ip"]), ("7 4111 1111 1111 1111 427-555-5262", ["card", "phone"]), ("12/31/1980", ["date"]),
    ("on 31.12.1980 or 12.31.1980", ["date"] * 2), ("427.555.5262", ["phone"]), ("+44 20 7946 0958 or +442079460958.", ["abroad"] * 2),
    ("+49 30 1234567", ["abroad"]), ("+1 427 555 5262", ["phone"])])
def test_values_beside_other_numbers_are_replaced_and_restored(text, found):
    # Made-up values; the card number is the usual documentation example.
    for key in (b"one", b"two", b"three"):
        new, spans = replace_values(text, key)
        assert [kind for kind, *_ in spans] == found and restore_values(new, spans, key) == text
        assert not {text[a:a + n] for _, a, n in spans} & {new[a:a + n] for _, a, n in spans}
        assert re.sub(r"\d+", "0", new) == re.sub(r"\d+", "0", text)


def test_pseudonyms_in_tables(spark):
    # Made-up values, and a text that isn't valid UTF-8.
    rows = [(1, b"born 12/31/1980, call 427.555.5262"), (2, b"1980-12-31"), (3, None), (4, b""), (5, b"\xff 4111111111111111 12")]
    docs = spark.createDataFrame(rows, "doc_id int, text binary").withColumn("text", F.col("text").cast("string"))
    done = pseudonymise(docs, KEY).cache()
    found = {r["doc_id"]: r for r in done.collect()}
    assert [[p["kind"] for p in found[i]["pseudonyms"]] for i in range(1, 6)] == [["date", "phone"], ["date"], [], [], ["card"]]
    month, day, year = found[1]["text"][5:15].split("/")
    assert found[2]["text"] == f"{year}-{month}-{day}"
    back = {r["doc_id"]: r["text"] for r in pseudonymise(done, KEY, back=True).collect()}
    assert back == {i: None if t is None else t.decode(errors="replace") for i, t in rows}
    with pytest.raises(ValueError):
        pseudonymise(docs, b"")


def test_invalid_numbers_stay():
    text = "4111111111111112 and 999.1.2.3 and 2021-02-30 and 000-12-3456 and 12.50"
    assert replace_values(text, KEY) == (text, [])


def test_layouts_become_turns(spark):
    turn = "array<struct<role: string, content: string>>"
    records = spark.createDataFrame([
        (1, "hi", "yo", None, None, None, None, "x"), (2, None, None, "do", "this", "done", None, "x"),
        (3, None, None, None, None, None, [("system", "s"), ("user", None)], "x"), (4, "hi", None, None, None, None, None, "x")],
        f"id int, prompt string, response string, instruction string, input string, output string, messages {turn}, layout string")
    found = {r["id"]: (r["layout"], r["turns"]) for r in canonical_turns(records).collect()}
    assert found == {1: ("prompt_response", [("user", "hi"), ("assistant", "yo")]),
                     2: ("instruction_input_output", [("user", "do\nthis"), ("assistant", "done")]),
                     3: ("messages", [("system", "s"), ("user", "")]), 4: (None, None)}


def test_other_fields_do_not_hide_a_layout(spark):
    # Chat turns made up for this test.
    records = spark.createDataFrame(
        [(1, "hi", None, [("user", "hi", "ann"), ("assistant", "yo", None)]), (2, "hi", "yo", None), (3, "hi", "yo", []), (4, None, None, [])],
        "id int, prompt string, response string, messages array<struct<role: string, content: string, name: string>>")
    turns = [("user", "hi"), ("assistant", "yo")]
    found = {r["id"]: (r["layout"], r["turns"]) for r in canonical_turns(records).collect()}
    assert found == {1: ("messages", turns), 2: ("prompt_response", turns), 3: ("prompt_response", turns), 4: (None, None)}


def test_scores_match_a_plain_model_that_adds_up_to_one(spark):
    pick = np.random.default_rng(5)
    learned = [" ".join(pick.choice(list("aaaabbbccdefgh"), pick.integers(0, 9))) for _ in range(60)]
    new = ["a b", "h h h", "new a", "", "a new new b", "g c h a d"]
    rows = [(i, t, i >= len(learned)) for i, t in enumerate(learned + new)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, held boolean")
    for order in (1, 2, 3):
        chance, vocabulary, contexts = plain.katz(learned, order)
        for context in contexts:
            assert abs(sum(chance(context, w) for w in [*vocabulary, "unseen"]) - 1) < 1e-9
        for r in score_texts(docs, F.col("held"), order=order).collect():
            tokens = ["<s>"] * (order - 1) + rows[r["id"]][1].split() + ["</s>"]
            wanted = sum(log10(chance(tuple(tokens[i - order + 1:i]), tokens[i])) for i in range(order - 1, len(tokens)))
            assert abs(r["score"] - wanted) < 1e-6


def test_scores_do_not_depend_on_the_number_of_partitions(spark):
    docs = spark.range(280).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a b"), F.col("id") % 7, F.lit("a")).alias("text"))
    one, many = ({r["id"]: r["score"] for r in score_texts(docs.repartition(n), F.col("doc_id") % 5 == 0).collect()} for n in (1, 70))
    assert one.keys() == many.keys() == set(range(280))
    assert all(abs(one[k] - many[k]) < 1e-9 for k in one)


def test_grader_learns_the_order_of_grades(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(900):
        grade = i % 3
        text = " ".join(rng.choice(words, 30)) + {0: " vile awful", 1: " meh ###", 2: " fine"}[grade]
        rows.append((i, text, grade))
    table = spark.createDataFrame(rows, "doc_id int, text string, grade int")
    model = train_grader(table.where("doc_id < 600"), table.where("doc_id < 600"))
    assert (np.diff(model[1]) > 0).all()
    held = grade_texts(table.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r["grading"]["expected"]) == r["grade"] for r in held]) > 0.95
    assert grade_texts(table, None).where("grading is not null").count() == 0


def test_repeated_rows_and_null_ids_keep_one(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other text here now"), (None, "only this one of all"), (2, "a b c d"), (None, None)]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter({rows[0]: 1, rows[2]: 1, rows[3]: 1, rows[5]: 1})


def test_windows_repeat_only_with_a_partner():
    text = np.random.default_rng(1).bytes(300)
    found = [[list(part) for part in repeated_windows(c, 200)] for c in (
        [text], [text[:200]], [text, text[50:260]], [b"x" * 200], [b"x" * 201], [text[:200], text[:200]], [text[:200], text[1:201]])]
    assert found == [[[]], [[]], [list(range(50, 61)), list(range(11))], [[]], [[0, 1]], [[0], [0]], [[], []]]


def test_long_texts_of_common_words_share_windows(spark):
    """A few common words make up all texts, so most of them meet in many ways, and only whole windows count."""
    pick = np.random.default_rng(9)
    text = lambda n: list(pick.choice(list("aaabbcdefgh"), n))
    items = [text(n) for n in (1500, 300, 10, 9, 3, 2)] + [["solo"], ["x"] * 12]
    docs = [text(4000), text(500) + items[0][100:900] + text(300) + items[0][880:1400], items[1][:9] + ["-"] + items[1][9:11], ["x"] * 30,
            items[1][5:14], ["solo"], items[3] + ["A"]]
    docs, items = ([(i, " ".join(t)) for i, t in enumerate(rows)] for rows in (docs, items))
    found = mark_contamination(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    digests = {r["doc_id"]: (r["c"]["n_words"], len(r["c"]["hits"]), len(r["c"]["items"]), plain.sha(",".join(r["c"]["items"])), len(r["c"]["hits"]) > 0)
               for r in found.withColumnRenamed("contamination", "c").collect()}
    assert digests == plain.contamination(docs, items)


def made_up_texts(n, seed, letters=5):
    """Texts of 250 different words in ten lines, made up for these tests."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), rng.integers(letters - 2, letters + 3)))
    return ["\n".join(" ".join(word() for _ in range(25)) for _ in range(10)) for _ in range(n)]


def test_outliers_in_each_statistic_are_rejected(spark):
    clean = made_up_texts(300, 1)
    passage = " ".join(clean[0].split()[:28])
    odd = [made_up_texts(1, 2, 8)[0], clean[1].replace(" ", " # ", 60), clean[2] + "\nab cd" * 4 + "\nef" * 12, f"{clean[3]} {passage} x {passage}"]
    fine = [clean[4] + " #", clean[5] + "\nab cd\nab cd", clean[6] + " " + " ".join(clean[6].split()[:6])]
    rows = [(i, t, "en", "a") for i, t in enumerate(clean + fine + odd)]
    judged = {r["id"]: r for r in judge_texts(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert not any(judged[i]["base_failed"] for i in judged)
    assert [judged[i]["kept"] for i in range(300, 307)] == [True] * 3 + [False] * 4
    assert sum(judged[i]["kept"] for i in range(300)) >= 297


def test_the_bulk_is_found_where_the_median_misleads(spark):
    """About half of the rows are a narrow cloud; the rest lie far to one side and pull medians and spreads away."""
    pick = np.random.default_rng(4)
    bulk = pick.normal([3, 1], [0.06, 0.03], (520, 2))
    wide = np.column_stack([pick.uniform(-20, 2, 480), pick.uniform(1.5, 30, 480)])
    rows = [("g", None, i, float(x), float(y)) for i, (x, y) in enumerate(np.vstack([bulk, wide]))]
    rows += [(None, "lone", -1, 7.0, 7.0)]
    table = spark.createDataFrame(rows, "k string, l string, id int, x0 double, x1 double")
    found = {r["id"]: r["distance"] for r in robust_distances(table, ["k", "l"], 2, share=0.5).collect()}
    assert len(found) == 1001 and found[-1] < 1e-9
    assert max(found[i] for i in range(520)) < min(found[i] for i in range(520, 1000))


def test_small_groups_are_measured_by_themselves(spark):
    groups = {("en", "a"): made_up_texts(150, 3), ("en", "b"): made_up_texts(30, 4), ("fi", "a"): made_up_texts(12, 5, 9), (None, None): made_up_texts(1, 6, 12)}
    rows = [(lang, source, t) for (lang, source), found in groups.items() for t in found] + [("fi", "a", made_up_texts(1, 7)[0])]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, lang string, source string, text string")
    kept = {r["id"]: r["kept"] for r in judge_texts(docs).collect()}
    assert all(kept[i] for i in range(180, 193)) and not kept[193]
    assert sum(kept[i] for i in range(180)) >= 177


def test_license_texts_are_known_without_their_title(spark):
    grant = "// Permission to use, copy, modify, and/or distribute this software for any\n// purpose with or without fee is hereby granted"
    texts = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated files",
             "isc": grant + ", provided that the above", "0bsd": grant + ".",
             "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted",
             "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
             "zlib": "1. The origin of this software must not be misrepresented;", "none": "Permission was granted. Redistribution is planned."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r["doc_id"]: {d["label"] for d in r["licenses"] if d["kept"]} for r in scan_licenses(docs).collect()}
    assert found == {k: {k} - {"none"} for k in texts}
