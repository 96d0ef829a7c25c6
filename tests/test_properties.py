"""Property checks with generated inputs (a few examples each, one Spark job per example)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emberlog.operators import catalog as cat
from emberlog.operators import resolve as res

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.sets(st.integers(min_value=0, max_value=9_999), min_size=1, max_size=300),
       st.permutations(list(range(10))))
def test_flag_addresses_are_one_to_one(spark, flags, targets):
    rows = spark.createDataFrame([("site", f, 1_000_000 + f) for f in flags], "kind string, id long, eventflag_id long")
    blocks = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(targets)], "from_block long, to_block long")
    out = cat.flag_address(rows, blocks).collect()
    assert len(out) == len(flags)
    assert len({(r["offset"], r["bit_mask"]) for r in out}) == len(flags)
    assert all(0 <= r["offset"] - 125 * targets[r["block"] - 1000] < 125 for r in out)


WORDS = st.sampled_from(["Gate", "Old Mine", "Keep", "Hall", "Lesser Shrine", "Tower"])
NAMES = st.builds(lambda a, b, suf: f"{a} - {b}{suf}", WORDS, WORDS, st.sampled_from(["", " Entrance", " Midway"]))


@SLOW
@given(st.lists(NAMES, min_size=1, max_size=20), st.integers(min_value=1, max_value=9))
def test_resolution_ignores_partitioning(spark, names, parts):
    texts = [("PlaceName", None, i, w) for i, w in enumerate(["Gate", "old-mine", "Keep", "Tower", "Hall"])]
    table = spark.createDataFrame(texts, "tag string, dlc string, id long, text_engus string")
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    one = res.resolve_names(res.place_candidates(frame.coalesce(1)), res.text_dictionary(table.coalesce(1), "PlaceName"))
    many = res.resolve_names(res.place_candidates(frame.repartition(parts)),
                             res.text_dictionary(table.repartition(parts), "PlaceName"))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
