import random

import pytest


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """A folder with small made-up tables: copies, near copies, shared passages, license lines, nulls, empty, blank and long texts."""
    pick = random.Random(7)
    syllables = "the an on er ti re in ed Éa ou st nd thing ha".split()
    word = lambda: "".join(pick.choice(syllables) for _ in range(pick.randint(1, 3)))
    text = lambda n: " ".join(word() + pick.choice(["", "", "", ".", ",\n", "\t"]) for _ in range(n))
    passage, lines = text(60), ["Released under the MIT License.", "GNU General Public License, version 3.", "CC BY-NC 4.0", "cc by cc by"]
    items = [(k, text(pick.randint(12, 30))) for k in range(12)] + [(90, "one two"), (91, ""), (92, None), (93, passage), (94, passage)]
    texts = [text(pick.randint(1, 250)) for _ in range(120)]
    texts += [t for t in texts[:15] for _ in range(2)] + [t.upper() for t in texts[15:20]] + [t + " more" for t in texts[20:40]]
    texts += [text(20) + " " + passage + " " + text(20) for _ in range(6)] + [text(9) + " " + items[k][1] + "! " + text(5) for k in range(8)]
    texts += [t + "\n" + line for t, line in zip(texts[40:60], lines * 5)] + ["| x " * 40, "same line\n" * 12, "one-two", "ONE TWO"]
    texts += [None, None, "", " \n\t ", "a", "x" * 450, "x" * 450, text(6000), "    \U0001f600 ok"]
    rows = [(k, t, pick.choice(["en", "de", None]), pick.choice(["a", "a", "a", "b", "É", None]), len(t or "")) for k, t in enumerate(texts)]
    labels = [(k, int("|" not in (t or "")), int(k % 9 == 0)) for k, t in enumerate(texts)] + [(0, 0, 0), (5, None, None)]
    root = tmp_path_factory.mktemp("corpus")
    for name, table, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", items, "item_id long, text string"), ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(table, schema).coalesce(2).write.parquet(f"{root}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}/empty/{name}.parquet")
    return str(root), rows, items
