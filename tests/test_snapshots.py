"""Snapshot analytics on small built saves, including uneven arrays and short bitmaps."""

import datetime as dt
import decimal

from emberlog.operators import snapshots as snap

SLOT_FIELDS = [
    "total_deaths_count", "last_rested_grace", "runes", "runes_memory", "vigor", "mind", "endurance", "strength",
    "dexterity", "intelligence", "faith", "arcane", "hp", "max_hp", "base_max_hp", "fp", "max_fp", "base_max_fp",
    "sp", "max_sp", "base_max_sp", "left_hand_armament1", "left_hand_armament2", "left_hand_armament3",
    "right_hand_armament1", "right_hand_armament2", "right_hand_armament3", "arrows1", "arrows2", "bolts1", "bolts2",
]
SCHEMA = (
    "save_id long, path string, polled_at timestamp_ntz, exists boolean, last_modified long, file_size long, "
    "account_id decimal(20,0), version long, active_profiles array<boolean>, "
    "profiles array<struct<character_name:string,level:long,seconds_played:long,runes_memory:long,map_id:binary>>, "
    "slots array<struct<event_flags:binary," + ",".join(f"{f}:long" for f in SLOT_FIELDS) + ",spell_ids:array<long>>>"
)


def slot(bitmap=b"", **kw):
    vals = {f: 0 for f in SLOT_FIELDS}
    vals.update(kw)
    return (bitmap, *[vals[f] for f in SLOT_FIELDS], kw.get("spell_ids", []))


def profile(name="", level=0, seconds=0, runes_memory=0, map_id=b"\x00\x00\x00\x00"):
    return (name, level, seconds, runes_memory, map_id)


def poll(save_id, minute, lm, profiles=None, slots=None, active=None, exists=True, account=123456789):
    at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)
    return (save_id, f"/saves/{save_id}.sl2", at, exists, lm, 100, decimal.Decimal(account), 1, active, profiles, slots)


def saves(spark, polls):
    return spark.createDataFrame(polls, SCHEMA)


def test_latest_snapshot_picks_newest_version_then_earliest_poll(spark):
    df = saves(spark, [
        poll(1, 0, 10, [profile("a")], [slot()]),
        poll(1, 1, 12, [profile("b")], [slot()]),
        poll(1, 2, 12, [profile("c")], [slot()]),
        poll(1, 3, 11, [profile("d")], [slot()]),
        poll(1, 4, 13, None, None),
        poll(1, 5, 14, [profile("e")], [slot()], exists=False),
        poll(2, 0, 5, None, None),
        poll(3, 0, None, [profile("n")], [slot()]),
        poll(3, 1, 4, [profile("m")], [slot()]),
        poll(3, 1, 4, [profile("m")], [slot()]),
    ])
    latest = snap.latest_snapshots(df)
    got = {r["save_id"]: r["profiles"][0]["character_name"] for r in latest.collect()}
    assert got == {1: "b", 3: "m"}
    assert latest.count() == 2


def test_zip_slots_stops_at_shorter_array_and_defaults_active(spark):
    df = saves(spark, [poll(1, 0, 1, [profile("a", 3), profile("b", 0), profile("c", 9)], [slot(b"\x01"), slot()],
                            active=[False, True])])
    pairs = snap.zip_slots_view(snap.zip_slots(snap.latest_snapshots(df)))
    got = [tuple(r) for r in pairs.orderBy("slot").collect()]
    assert got == [(1, 0, False, "a", 3, 1), (1, 1, True, "b", 0, 0)]


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "kind string, id long, offset long, bit_mask smallint")


def test_bit_tests_golden_and_null_past_end(spark):
    df = saves(spark, [poll(1, 0, 1, [profile("a", 5)], [slot(bytes([0x00, 0x80]))])])
    pairs = snap.zip_slots(snap.latest_snapshots(df))
    cat = _catalog(spark, [("boss", 1, 1, 128), ("boss", 2, 1, 64), ("site", 3, 9, 1)])
    m = {r["id"]: r["is_set"] for r in snap.flag_matrix(pairs, cat).collect()}
    assert m == {1: True, 2: False, 3: None}
    counts = [tuple(r) for r in snap.slot_progress(pairs, cat).collect()]
    assert counts == [(1, 0, 1, 0)]


def test_chunked_path_equals_inline_path(spark):
    bitmap = bytes((i * 37) % 256 for i in range(9000))
    df = saves(spark, [
        poll(1, 0, 1, [profile("a", 5), profile("b", 0)], [slot(bitmap), slot(b"")]),
        poll(2, 0, 1, [profile("c", 1)], [slot(bitmap[:5000])]),
    ])
    pairs = snap.zip_slots(snap.latest_snapshots(df))
    rows = [("boss" if i % 3 else "site", i % 400, (i * 7) % 9100, 1 << (i % 8)) for i in range(3000)]
    cat = _catalog(spark, rows)
    inline = sorted(map(tuple, snap.flags_set(snap.slot_flag_tests(pairs, cat)).collect()))
    chunked = sorted(map(tuple, snap.flags_set(snap.slot_flag_tests(pairs, cat, limit=10)).collect()))
    assert inline == chunked and inline
    a = sorted(map(tuple, snap.slot_progress(pairs, cat).collect()))
    b = sorted(map(tuple, snap.slot_progress(pairs, cat, limit=10).collect()))
    assert a == b
    m1 = sorted(map(tuple, snap.flag_matrix(pairs, cat).collect()), key=str)
    m2 = sorted(map(tuple, snap.flag_matrix(pairs, cat, limit=10).collect()), key=str)
    assert m1 == m2


def test_bit_tests_against_brute_force(spark):
    import random

    rng = random.Random(7)
    bitmaps = [bytes(rng.randrange(256) for _ in range(rng.choice([0, 3, 40]))) for _ in range(6)]
    df = saves(spark, [poll(i, 0, 1, [profile("p", 1)], [slot(b)]) for i, b in enumerate(bitmaps)])
    pairs = snap.zip_slots(snap.latest_snapshots(df))
    entries = [("boss", rng.randrange(30), rng.randrange(45), 1 << rng.randrange(8)) for _ in range(200)]
    got = sorted(map(tuple, snap.flags_set(snap.slot_flag_tests(pairs, _catalog(spark, entries))).collect()))
    want = sorted({(i, 0, k, ident) for i, b in enumerate(bitmaps) for k, ident, off, mask in entries
                   if off < len(b) and b[off] & mask})
    assert got == want


def test_snapshot_summary_golden(spark):
    df = saves(spark, [
        poll(1, 0, 1, [profile("", 0), profile("x", 9)], [slot(), slot()], active=[False, False]),
        poll(2, 0, 1, [profile("a", 1), profile("b", 2)], [slot(), slot()], active=[False, True, True]),
        poll(3, 0, 1, [profile("a", 1)], [slot()], active=None),
    ])
    got = {r["save_id"]: (r["slot_names"], r["slot_count"], r["active_slot"])
           for r in snap.snapshot_summary(snap.latest_snapshots(df)).collect()}
    assert got == {1: (["", "x"], 1, 0), 2: (["a", "b"], 2, 1), 3: (["a"], 1, 0)}


def test_profile_metrics_and_loadout(spark):
    s = slot(hp=50, max_hp=200, fp=1, max_fp=0, sp=3, max_sp=None, left_hand_armament1=4294967295,
             right_hand_armament1=110000, arrows1=1510003, bolts2=7, spell_ids=[4294967295, 6000])
    df = saves(spark, [poll(1, 0, 1, [profile("Ash", 10, 3780)], [s], account=76561198000001234)])
    pairs = snap.zip_slots(snap.latest_snapshots(df))
    m = snap.profile_metrics(pairs).collect()[0]
    assert (m["handle"], m["hours"], m["hp_pct"], m["fp_pct"], m["sp_pct"]) == ("Ash#1234", 1.1, 25.0, None, None)
    lo = snap.loadout(pairs).collect()[0]
    assert tuple(lo["left"][0]) == (4294967200, 95)
    assert [tuple(x) for x in lo["right_row"]] == [(110000, 0), (0, 0), (0, 0), (1510000, 3), (0, 0)]
    assert [tuple(x) for x in lo["left_row"]][-1] == (0, 7)


def test_reconcile_fields_is_null_safe(spark):
    df = saves(spark, [poll(1, 0, 1, [profile("a", 1, runes_memory=5), profile("b", 1, runes_memory=None),
                                      profile("c", 1, runes_memory=None)],
                            [slot(runes_memory=5), slot(runes_memory=None), slot(runes_memory=2)])])
    got = [r["slot"] for r in snap.reconcile_fields(snap.zip_slots(snap.latest_snapshots(df))).collect()]
    assert got == [2]


def test_snapshot_status_states(spark):
    df = saves(spark, [
        poll(1, 0, 100, [profile()], [slot()]), poll(1, 5, 200, None, None),
        poll(2, 0, 50, [profile()], [slot()]), poll(2, 9, None, None, None, exists=False),
    ])
    keys = snap.latest_snapshot_keys(df)
    got = {r["save_id"]: (r["status"], r["last_modified"], r["age_seconds"], r["loaded_version"])
           for r in snap.snapshot_status(df, keys, 1000).collect()}
    assert got == {1: ("stale", 200, 800, 100), 2: ("missing", 0, None, 50)}


def test_boss_clear_rates_against_brute_force(spark):
    bitmaps = [bytes([0b10100000]), bytes([0b10000000]), b"", bytes([0xFF])]
    levels = [5, 3, 4, 0]
    df = saves(spark, [poll(i, 0, 1, [profile("p", lv)], [slot(b)]) for i, (b, lv) in enumerate(zip(bitmaps, levels))])
    pairs = snap.zip_slots(snap.latest_snapshots(df))
    cat = _catalog(spark, [("boss", 1, 0, 128), ("boss", 2, 0, 32), ("boss", 3, 0, 1), ("site", 9, 0, 128)])
    bosses = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    got = {r["id"]: (r["slots"], r["cleared"], r["share"]) for r in snap.boss_clear_rates(pairs, cat, bosses).collect()}
    assert got == {1: (3, 2, 2 / 3), 2: (3, 1, 1 / 3), 3: (3, 0, 0.0), 4: (3, 0, 0.0)}
    none_played = snap.boss_clear_rates(pairs.filter("slot > 5"), cat, bosses).collect()
    assert {(r["slots"], r["cleared"], r["share"]) for r in none_played} == {(0, 0, None)}


def test_write_report_round_trip(spark, tmp_dir):
    report = spark.createDataFrame([(2, 1, 5), (1, 0, 3), (2, 0, 4)], "save_id long, slot int, bosses long")
    snap.write_report(report, tmp_dir, partitions=2)
    back = spark.read.parquet(tmp_dir)
    assert sorted(map(tuple, back.collect())) == [(1, 0, 3), (2, 0, 4), (2, 1, 5)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_set_flags_of_a_slot_take_little_time(spark):
    import time

    pairs = snap.zip_slots(snap.latest_snapshots(saves(spark, [poll(1, 0, 1, [profile("a", 5)], [slot(b"\xff" * 10000)])])))
    cat = spark.range(80000).selectExpr("'boss' kind", "id", "id div 8 offset", "cast(shiftleft(1, cast(id % 8 as int)) as smallint) bit_mask")
    start = time.monotonic()
    assert snap.slot_flags_set(pairs, cat).count() == 80000
    assert time.monotonic() - start < 20


def test_first_defeats_of_cleared_flags_and_repeated_polls(spark):
    versions = [(0, 10, b"\x00"), (1, 20, b"\x80"), (2, 20, b"\xff"), (3, 30, b"\x40"), (4, 40, b"\xc0"), (5, 5, b"")]
    df = saves(spark, [poll(1, minute, lm, [profile("a", lm, lm * 2)], [slot(bits)]) for minute, lm, bits in versions])
    first = snap.boss_first_defeats(df, _catalog(spark, [("boss", 1, 0, 128), ("boss", 2, 0, 64), ("boss", 3, 0, 1), ("site", 4, 0, 128)]))
    assert sorted(map(tuple, first.collect())) == [(1, 0, 1, 20, 10, 20, 40), (1, 0, 2, 30, 20, 30, 60)]
    assert "SortAggregate" not in _plan(first).split("Window")[0]


def test_names_are_joined_to_the_catalog_not_to_the_flags(spark):
    pairs = snap.zip_slots(snap.latest_snapshots(saves(spark, [poll(1, 0, 1, [profile("a", 5)], [slot(b"\xa0")])])))
    cat = _catalog(spark, [("boss", 7, 0, 128), ("boss", 3, 0, 32), ("site", 3, 0, 64)])
    details = spark.createDataFrame([("boss", 7, "Seven"), ("site", 3, "Three")], "kind string, id long, name string")
    matrix = snap.flag_matrix(pairs, cat, details=details)
    assert sorted(map(tuple, matrix.collect())) == [(1, 0, "boss", 3, True, None), (1, 0, "boss", 7, True, "Seven"), (1, 0, "site", 3, False, "Three")]
    assert "Join" not in _plan(matrix).split("Generate")[0] and "lambdafunction" not in _plan(snap.flag_matrix(pairs, cat))
    published = spark.createDataFrame([("boss", 7, 70, 1), ("boss", 3, 30, None), ("site", 3, 31, 1)], "kind string, id long, flag_id long, map_id long")
    areas = spark.createDataFrame([("boss", 1, "North")], "kind string, map_id long, area string")
    listed = snap.enrich_flag_ids(pairs, cat, published, areas)
    assert sorted(map(tuple, listed.collect())) == [(1, 0, "boss", 3, 0, 30, None, None), (1, 0, "boss", 7, 1, 70, 1, "North")]
    assert "Window" not in _plan(listed)
