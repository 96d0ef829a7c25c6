"""Label splitting, candidate walks and name resolution."""


from emberlog.operators import resolve as res


def test_split_bracket_label_goldens(spark):
    labels = ["[Old Mine] Guard", "Guard", "[A] B] C", "", "[Keep]  Two spaces\r"]
    df = spark.createDataFrame([(x,) for x in labels], "name string")
    got = [tuple(r) for r in res.split_bracket_label(df).select("map_name", "npc_name").collect()]
    assert got == [("Old Mine", "Guard"), ("Guard", None), ("A", "B"), ("", None), ("Keep", " Two spaces\r")]


def _walk(spark, names, entity=False):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = res.entity_candidates(df) if entity else res.place_candidates(df)
    rows = out.orderBy("name", "position").collect()
    result = {}
    for r in rows:
        result.setdefault(r["name"], []).append(r["candidate"])
    return result


def test_place_walk_golden(spark):
    got = _walk(spark, ["Gate - Mine Entrance"])
    assert got["Gate - Mine Entrance"] == [
        "Gate - Mine Entrance", "Mine Entrance", "Mine", "Gate", "Gate - Mine", "Mine", "Gate"]


def test_place_walk_alias_stops_and_generic_tail_is_skipped(spark):
    got = _walk(spark, ["Saltmere - Meeting Hall", "Keep - Lesser Shrine", "", None])
    assert got["Saltmere - Meeting Hall"] == ["Saltmere - Meeting Hall", "Temple of Saltmere"]
    assert got["Keep - Lesser Shrine"] == ["Keep - Lesser Shrine", "Keep"]
    assert "" not in got and None not in got


def test_entity_walk_removes_one_suffix(spark):
    got = _walk(spark, ["Knights (Duo)", "Ironhound Pack", "Wolves"], entity=True)
    assert got["Knights (Duo)"] == ["Knights (Duo)", "Knights"]
    assert got["Ironhound Pack"] == ["Ironhound Pack", "Ironhound Alpha"]
    assert got["Wolves"] == ["Wolves", "Wolve"]


def test_level_wise_walk_equals_batched_walk(spark):
    names = ["Gate - Mine Entrance", "A - B - C Midway Entrance", "Saltmere - Meeting Hall", "X - Lesser Shrine",
             "Lornreach Far North", "Plain", " Entrance", "Road - "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    fast = res.place_candidates(df).select("name", "position", "candidate")
    slow = res.candidate_walk_levels(df, res.PLACE_ALIASES, None, res.PLACE_SEPARATOR, res.GENERIC_TAILS,
                                     res.PLACE_SUFFIXES).select("name", "position", "candidate")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))
    ents = spark.createDataFrame([(n,) for n in ["Knights (Duo)", "Hounds", "Ironhound Pack", "Gate - Guards"]],
                                 "name string")
    fast = res.entity_candidates(ents).select("name", "position", "candidate")
    slow = res.candidate_walk_levels(ents, res.ENTITY_ALIASES, res.ENTITY_SUFFIXES, res.PLACE_SEPARATOR,
                                     res.GENERIC_TAILS, res.PLACE_SUFFIXES).select("name", "position", "candidate")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def _table(spark, rows):
    return spark.createDataFrame(rows, "tag string, dlc string, id long, text_engus string")


def test_resolve_prefers_earlier_candidate_even_if_only_normalised(spark):
    table = _table(spark, [("PlaceName", None, 1, "Gate"), ("PlaceName", None, 2, "Old Mine")])
    names = spark.createDataFrame([("Gate - old mine",)], "name string")
    got = res.resolve_names(res.place_candidates(names), res.text_dictionary(table, "PlaceName")).collect()
    assert [(r["name"], r["text_id"]) for r in got] == [("Gate - old mine", 2)]


def test_resolve_exact_before_normalised_and_base_before_addon(spark):
    table = _table(spark, [
        ("PlaceName", "dlc01", 5, "Old Mine"), ("PlaceName", None, 9, "Old Mine"),
        ("PlaceName", None, 3, "old-mine"), ("PlaceName", None, 4, None), ("NpcName", None, 1, "Old Mine"),
    ])
    names = spark.createDataFrame([("Old Mine",), ("OLD MINE",), ("Nowhere",)], "name string")
    got = {r["name"]: r["text_id"] for r in
           res.resolve_names(res.place_candidates(names), res.text_dictionary(table, "PlaceName")).collect()}
    assert got == {"Old Mine": 9, "OLD MINE": 3, "Nowhere": None}


def test_unresolved_names_reports_places_and_entities(spark):
    labels = spark.createDataFrame([
        ("Keep", "Guard", None, 7), ("Keep", "Guard", None, 7), ("", "Ghost", 1, None), ("Hall", None, 2, None),
    ], "map_name string, npc_name string, map_text_id long, npc_text_id long")
    got = sorted(map(tuple, res.unresolved_names(labels).collect()), key=str)
    assert got == sorted([("place", "Keep", "Guard"), ("entity", None, "Ghost")], key=str)
