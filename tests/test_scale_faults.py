"""Results that must not depend on how rows are cut into partitions, batches or documents."""

import datetime as dt
import glob
import gzip
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberlog.operators import archives as arc
from emberlog.operators import catalog as cat
from emberlog.operators import snapshots as snap
from emberlog.plans.common import Game
from emberlog.sources import text_files
from emberlog.sources.containers import expand
from emberlog.streaming.requests import _accept_requests
from emberlog.streaming.snapshots import _accept_newer


def test_global_ranks_are_exact_over_stored_rows(spark, tmp_dir):
    spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("path"), F.repeat(F.lit("x"), 50).alias("rest")).repartition(
        7).write.parquet(tmp_dir + "/paths")
    ranked = arc.global_rank(spark.read.parquet(tmp_dir + "/paths"), [F.col("path").asc()]).orderBy("path").select("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 20_001))


def test_a_corrupt_member_keeps_its_neighbours():
    # A zip made for the test, with one good file and one gzip file cut short.
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("good.txt", b"good")
        z.writestr("bad.gz", gzip.compress(b"x" * 1000)[:-12])
    edges, _, errors = expand("inst/a.zip", data.getvalue())
    assert len(edges) == 2 and len(errors) == 1 and "bad.gz" in errors[0]["src_path"]


def test_large_catalog_is_one_document(spark):
    data = spark.range(100_001).select("id")
    texts = spark.createDataFrame([("en", "name", 1, "a")], "lang string, field string, key long, text string")
    assert cat.bundle_documents(data, texts).count() == 1


def test_strict_row_count_check_fails(spark):
    pair = {"sites": (spark.range(3), spark.range(4))}
    assert [r["ok"] for r in cat.join_cardinality_check(pair).collect()] == [False]
    with pytest.raises(Exception, match="row count"):
        cat.join_cardinality_check(pair, strict=True).collect()


def test_null_slots_have_no_names(spark):
    row = (1, 1, 1, [True], [("a", 3)], None)
    latest = spark.createDataFrame([row], "save_id long, account_id long, version long, active_profiles array<boolean>, "
                                   "profiles array<struct<character_name string, level long>>, slots array<struct<hp long>>")
    got = snap.snapshot_summary(latest).first()
    assert (got["slot_names"], got["slot_count"]) == ([], 0)


class State:
    """A stream's state for one key, held in memory."""
    hasTimedOut, exists, get = False, False, None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        pass


def test_streams_order_rows_over_arrow_batches():
    at = lambda s: dt.datetime(2026, 1, 1) + dt.timedelta(seconds=s)
    polls = [pd.DataFrame({"last_modified": [v], "polled_at": [at(v)]}) for v in (5, 1, 3)]
    assert [r for df in _accept_newer((7,), iter(polls), State()) for r in df["last_modified"]] == [1, 3, 5]
    asked = [pd.DataFrame({"request_id": [s], "requested_at": [at(s)], "path": "p", "url": "u", "event_micros": [s * 1_000_000]})
             for s in (700, 0, 100)]
    assert [r for df in _accept_requests(600)(("u",), iter(asked), State()) for r in df["request_id"]] == [0, 700]


def test_changed_tables_are_read_again(spark, tmp_dir):
    from emberlog.plans import common

    spark.range(1).write.parquet(tmp_dir + "/t.parquet")
    game = lambda: Game(spark, tmp_dir)._memo("t", lambda: spark.read.parquet(tmp_dir + "/t.parquet"), keep=True).count()
    assert game() == 1
    spark.range(5).write.mode("append").parquet(tmp_dir + "/t.parquet")
    assert game() == 6
    common.release(spark, tmp_dir)


def test_profile_reports_do_not_read_bitmaps(spark, sf001):
    from emberlog.plans import snapshots as plans

    for report in (plans.slot_profile, plans.loadout, plans.profile_metrics, plans.reconcile_fields, plans.snapshot_summary,
                   plans.latest_snapshots):
        plan = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "event_flags" not in plan, report.__name__


POLLS = "save_id long, path string, polled_at timestamp_ntz, exists boolean, last_modified long, file_size long, profiles array<string>"


def test_only_files_with_newest_polls_are_opened(spark, tmp_dir):
    at = lambda minute: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)
    for k in range(3):
        rows = [(i, f"p{i}", at(k), True, 10 + k, 5, ["p"]) for i in range(4)]
        spark.createDataFrame(rows, POLLS).coalesce(1).write.parquet(f"{tmp_dir}/polls/day={k}")
    latest = snap.latest_snapshots(spark.read.parquet(f"{tmp_dir}/polls"))
    for old in glob.glob(f"{tmp_dir}/polls/day=[01]/*.parquet"):
        with open(old, "wb") as f:  # anything that opens these files now fails
            f.write(b"broken on purpose")
    assert [r["last_modified"] for r in latest.collect()] == [12] * 4


def test_tied_polls_give_one_whole_row(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, "p", at, True, 100, 9, None), (1, "p", at, True, 200, 3, None), (1, "p", at, True, 200, 2, None), (1, "p", at, True, 150, 7, None)]
    for order in (rows, rows[::-1]):
        status = snap.snapshot_status(spark.createDataFrame(order, POLLS), spark.createDataFrame([], "save_id long, last_modified long"), 1000)
        assert [(r["last_modified"], r["file_size"]) for r in status.collect()] == [(200, 3)]


def test_polls_without_a_version_are_not_accepted():
    at = dt.datetime(2026, 1, 1)
    polls = lambda *versions: iter([pd.DataFrame({"last_modified": versions, "polled_at": [at] * len(versions)})])
    state = State()
    assert not list(_accept_newer((7,), polls(None), state)) and not state.exists
    assert [r for df in _accept_newer((7,), polls(None, 3.0), state) for r in df["last_modified"]] == [3]
    assert not list(_accept_newer((7,), polls(None, 2.0, 3.0), state)) and state.get == (3,)


def test_an_empty_catalog_has_a_header(spark, tmp_dir):
    text_files.write_csv(spark.createDataFrame([], "id long, name string"), f"{tmp_dir}/empty", files=1)
    assert [r["value"] for r in spark.read.text(f"{tmp_dir}/empty").collect()] == ['"id","name"']
    text_files.write_csv(spark.range(2), f"{tmp_dir}/few", files=4)
    for file in glob.glob(f"{tmp_dir}/few/*.txt"):
        with open(file) as f:
            assert f.readline() == '"id"\n'


def test_text_queries_do_not_read_file_contents(spark, sf001):
    from emberlog.plans import catalogs, snapshots as plans

    for query in (catalogs.text_maps, catalogs.lookup_text, catalogs.key_uniqueness_audit, plans.equipment_report):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "content" not in plan, query.__name__
