"""Flag addresses, enums, publishing steps, text maps and audits."""

from pyspark.sql import functions as F

from emberlog.operators import catalog as cat
from emberlog.operators import text as txt


def test_flag_address_goldens(spark):
    rows = spark.createDataFrame(
        [("site", 1, 73000), ("boss", 2, 10000800), ("site", 3, 73007), ("site", 4, 73008), ("site", 5, 73999),
         ("boss", 6, 99000)], "kind string, id long, eventflag_id long")
    bm = spark.createDataFrame([(73, 23), (10000, 11067)], "from_block long, to_block long")
    got = {r["id"]: (r["offset"], r["bit_mask"]) for r in cat.flag_address(rows, bm).collect()}
    assert got == {1: (2875, 128), 2: (1383475, 128), 3: (2875, 1), 4: (2876, 128), 5: (2999, 1)}
    unmapped = [r["id"] for r in cat.unmapped_flags(rows, bm).collect()]
    assert unmapped == [6]


def test_flag_addresses_are_distinct(spark):
    rows = spark.range(0, 3000).select(F.lit("site").alias("kind"), F.col("id"), (F.col("id") + 73000).alias("eventflag_id"))
    bm = spark.createDataFrame([(73, 23), (74, 24), (75, 25)], "from_block long, to_block long")
    out = cat.flag_address(rows, bm)
    assert out.select("offset", "bit_mask").distinct().count() == 3000


def test_decode_enum_goldens(spark):
    rows = spark.createDataFrame([(1, 0), (2, 5), (3, 16), (4, 19), (5, -1), (6, None)], "id long, type_code long")
    got = {r["id"]: r["type"] for r in cat.decode_enum(rows, "type_code").collect()}
    assert got == {1: "Normal", 2: "Sorcery", 3: "Incantation"}


def test_drop_item_placeholders_is_exact(spark):
    rows = spark.createDataFrame([("Rapier",), ("[ERROR]",), ("DLC dummy",), ("dlc dummy",), (None,), ("ERROR",)],
                                 "name_engus string")
    assert [r[0] for r in cat.drop_item_placeholders(rows).collect()] == ["Rapier", "dlc dummy", "ERROR"]


def _entries(spark, rows):
    return spark.createDataFrame(rows, "path string, position int, id long, text string")


def test_message_table_cross_product_and_missing_language(spark):
    entries = _entries(spark, [
        ("msg/engus/Place.json", 0, 1, "A"), ("msg/engus/Place.json", 1, 1, "A2"),
        ("msg/zhocn/Place.json", 0, 1, "甲"), ("msg/jpnjp/Place_dlc01.json", 0, 1, "ア"),
        ("msg/engus/GR_Menu.json", 0, 7, None),
    ])
    got = sorted(map(tuple, txt.message_table(entries).collect()), key=str)
    assert got == sorted([
        ("Place", None, 1, "甲", None, "A"), ("Place", None, 1, "甲", None, "A2"),
        ("Place", "dlc01", 1, None, "ア", None), ("GR_Menu", None, 7, None, None, None),
    ], key=str)


def test_text_maps_last_row_wins_and_keeps_null(spark):
    kept = spark.createDataFrame([
        (10, "base", None, 0, "old"), (10, "addon", "dlc01", 3, "new"), (11, "base", None, 0, None),
        (None, "base", None, 1, "no key"),
    ], "id long, tag string, name_dlc string, name_pos_engus int, name_engus string")
    got = {(r["key"]): r["text"] for r in cat.text_maps(kept, "weapon", {"name": "id"}, ["engus"]).collect()}
    assert got == {10: "new", 11: None}


def test_bundle_documents_round_trip(spark, tmp_dir):
    from emberlog.sources import text_files as tf

    data = spark.createDataFrame([(1, 7, "Normal", None), (2, 8, "Tear", "icons/icon_00008.png")],
                                 "id long, icon_id long, type string, path string")
    texts = spark.createDataFrame([("goods", "zhocn", "name", 1, "甲"), ("goods", "engus", "name", 2, None)],
                                  "catalog string, lang string, field string, key long, text string")
    cat.write_bundle(cat.bundle_documents(data, texts, shards=2), tmp_dir)
    docs = tf.read_bundle_documents(spark, tmp_dir)
    back = tf.bundle_texts(docs, "goods").collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, texts.collect()), key=str)
    rows = tf.bundle_data(docs, {"id": "long", "icon_id": "long", "type": "string", "path": "string"}).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, data.collect()), key=str)
    assert sum(r["count"] for r in docs.collect()) == 2
    raw = "".join(open(f"{tmp_dir}/{f}", encoding="utf-8").read() for f in __import__("os").listdir(tmp_dir) if f.startswith("part-"))
    assert "甲" in raw and "\\u" not in raw


def test_audits_report_without_failing(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    b = spark.createDataFrame([(1,), (2,)], "id long")
    chk = {r["catalog"]: r["ok"] for r in cat.join_cardinality_check({"x": (b, a), "y": (b, b)}).collect()}
    assert chk == {"x": False, "y": True}
    audit = {r["catalog"]: (r["rows"], r["distinct_keys"]) for r in
             cat.key_uniqueness_audit({"x": (a, "id")}).collect()}
    assert audit == {"x": (3, 2)}
    coll = sorted(tuple(r) for r in cat.key_collisions({"x": (a, "id")}).collect())
    assert coll == [("x", 1, 2, 1), ("x", 1, 2, 1)]


def test_attach_row_names_never_multiplies(spark):
    params = spark.createDataFrame([("SiteParam", 1), ("SiteParam", 1), ("SiteParam", 2), ("PointParam", 1)],
                                   "param string, id long")
    names = spark.createDataFrame([("SiteParam", 5, 1, "later"), ("SiteParam", 0, 1, "first"),
                                   ("PointParam", 1, 9, "other")], "list_name string, line_no int, id long, name string")
    got = sorted(map(tuple, txt.attach_row_names(params, names).collect()), key=str)
    assert got == sorted([("SiteParam", 1, "first"), ("SiteParam", 1, "first"), ("SiteParam", 2, None),
                          ("PointParam", 1, None)], key=str)


def test_scan_name_list_rejects_bad_lines(spark):
    # Lines made up for the test, covering the malformed shapes the lists contain.
    lines = ["12 Name", "-3 Neg", "x1 Bad", "", "99", "7  Two", "8 CR\r", "99999999999999999999 Big", "5 Trail\n"]
    df = spark.createDataFrame([("L", i, s) for i, s in enumerate(lines)], "list_name string, line_no int, line string")
    parsed, rejects = txt.scan_name_list(df)
    assert [(r["id"], r["name"]) for r in parsed.orderBy("line_no").collect()] == [
        (12, "Name"), (-3, "Neg"), (7, " Two"), (8, "CR\r"), (5, "Trail")]
    assert sorted(r["line_no"] for r in rejects.collect()) == [2, 3, 4, 7]


def test_groups_per_key_counts_null_as_a_value(spark):
    h = spark.createDataFrame([("point", "a", 1), ("point", "a", None), ("point", "a", 1), ("point", None, 2),
                               ("site", "a", 3)], "source string, map_efid string, area_sub_id long")
    got = {r["map_efid"]: r["groups"] for r in cat.groups_per_key(h).collect()}
    assert got == {"a": 2, None: 1}


def test_decode_enum_keep_unknown_and_keep_first_and_language_structs(spark):
    rows = spark.createDataFrame([(1, 0), (2, 19)], "id long, type_code long")
    got = {r["id"]: r["type"] for r in cat.decode_enum(rows, "type_code", keep_unknown=True).collect()}
    assert got == {1: "Normal", 2: "19"}
    items = spark.createDataFrame([(7, 3, "c"), (7, 1, "a"), (7, 1, "b"), (8, 5, None)], "icon long, id long, name string")
    first = {r["icon"]: (r["id"], r["name"]) for r in cat.keep_first(items, ["icon"], ["id"]).collect()}
    assert first == {7: (1, "a"), 8: (5, None)}
    wide = spark.createDataFrame([(1, "甲", "ア", "A")], "id long, name_zhocn string, name_jpnjp string, name_engus string")
    packed = cat.pack_language_struct(wide, ["name"]).collect()[0]
    assert packed["name"].asDict() == {"zhocn": "甲", "jpnjp": "ア", "engus": "A"}
