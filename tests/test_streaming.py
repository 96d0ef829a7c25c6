"""Streams over landed files: acceptance of newer versions, restarts, and request dedup."""

import datetime as dt
import os


from emberlog.streaming import requests as req
from emberlog.streaming import snapshots as stream

POLL_SCHEMA = "save_id long, polled_at timestamp_ntz, exists boolean, last_modified long, profiles array<string>"


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def poll(save, minute, lm, ok=True, exists=True):
    return (save, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute), exists, lm, ["p"] if ok else None)


def run_accept(spark, source, base):
    live = stream.read_poll_stream(spark, source, POLL_SCHEMA, files_per_trigger=1)
    stream.run_to_table(stream.accepted_versions(live), os.path.join(base, "sink"), os.path.join(base, "ckpt"))
    return sorted((r["save_id"], r["last_modified"]) for r in spark.read.parquet(os.path.join(base, "sink")).collect())


def test_versions_10_12_11_12_emit_10_and_first_12_across_restarts(spark, tmp_dir):
    source = os.path.join(tmp_dir, "source")
    land(spark, source, [poll(1, 0, 10)], POLL_SCHEMA)
    land(spark, source, [poll(1, 1, 12), poll(2, 1, 5, ok=False)], POLL_SCHEMA)
    assert run_accept(spark, source, tmp_dir) == [(1, 10), (1, 12)]
    land(spark, source, [poll(1, 2, 11)], POLL_SCHEMA)
    land(spark, source, [poll(1, 3, 12), poll(2, 3, 4, exists=False), poll(2, 4, 6)], POLL_SCHEMA)
    assert run_accept(spark, source, tmp_dir) == [(1, 10), (1, 12), (2, 6)]
    assert run_accept(spark, source, tmp_dir) == [(1, 10), (1, 12), (2, 6)]
    polls = sorted((tuple(r) for r in spark.read.parquet(source).collect()), key=lambda r: (r[1], r[3] or 0))
    last, accepted = {}, []
    for save, _at, exists, lm, profiles in polls:
        if exists and profiles is not None and (save not in last or lm > last[save]):
            last[save] = lm
            accepted.append((save, lm))
    assert sorted(accepted) == [(1, 10), (1, 12), (2, 6)]


def test_only_polls_in_question_are_held():
    """One save with many polls in shuffled batches: the result is that of all polls in order."""
    import numpy as np
    import pandas as pd

    class State:
        exists, get = True, (40,)

        def update(self, value):
            self.get = value

    pick, state = np.random.default_rng(3), State()
    polls = pd.DataFrame({"save_id": 7, "last_modified": pick.integers(0, 5000, 20_000).astype(float),
                          "polled_at": pd.Timestamp("2026-01-01") + pd.to_timedelta(pick.integers(0, 9000, 20_000), unit="s")})
    polls.loc[::11, "last_modified"] = None
    found = pd.concat(stream._accept_newer((7,), (polls[i::50] for i in range(50)), state))
    last, wanted = 40, []
    for at, version in sorted(zip(polls["polled_at"], polls["last_modified"].fillna(-1))):
        if version > last:
            last = version
            wanted.append((at, version))
    assert list(zip(found["polled_at"], found["last_modified"])) == wanted and state.get == (last,)


REQ_SCHEMA = "request_id long, requested_at timestamp_ntz, path string, url string"


def test_dedup_requests_matches_batch_rule(spark, tmp_dir):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, t0, "p", "u"), (2, t0 + dt.timedelta(seconds=599), "p", "u"), (3, t0 + dt.timedelta(seconds=600), "p", "u"),
            (4, t0 + dt.timedelta(seconds=601), "p", "v"), (5, t0 + dt.timedelta(seconds=1300), "p", "u"),
            (6, t0 + dt.timedelta(seconds=1300), "p", "U"), (7, t0 + dt.timedelta(seconds=5000), "p", "u")]
    source = os.path.join(tmp_dir, "source")
    for chunk in (rows[:2], rows[2:4], rows[4:]):
        land(spark, source, chunk, REQ_SCHEMA)
    live = spark.readStream.schema(REQ_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    sink = os.path.join(tmp_dir, "sink")
    stream.run_to_table(req.dedup_requests(live), sink, os.path.join(tmp_dir, "ckpt"))
    got = sorted(r["request_id"] for r in spark.read.parquet(sink).collect())
    assert got == [1, 3, 4, 5, 6, 7]
    assert brute_force_dedup(rows) == got


def brute_force_dedup(rows, window_seconds=600):
    """The acceptance rule applied directly, in time order per URL (the test's own statement)."""
    window = dt.timedelta(seconds=window_seconds)
    last, accepted = {}, []
    for rid, at, _path, url in sorted(rows, key=lambda r: (r[1], r[0])):
        prev = last.get(url)
        if prev is None or not (at - window < prev <= at):
            last[url] = at
            accepted.append(rid)
    return sorted(accepted)


PROGRESS_SCHEMA = ("save_id long, polled_at timestamp_ntz, exists boolean, last_modified long, "
                   "profiles array<string>, slots array<string>")


def test_progress_stream_serves_newest_and_survives_restart(spark, tmp_dir):
    from pyspark.sql import functions as F

    def build(snaps):
        return snaps.select("save_id", "last_modified", F.size("slots").alias("slots"))

    def p(save, minute, lm, slots, ok=True):
        return (save, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute), True, lm, ["p"] if ok else None, slots)

    source, report, ckpt = (os.path.join(tmp_dir, x) for x in ("source", "report", "ckpt"))
    land(spark, source, [p(1, 0, 10, ["a"]), p(2, 0, 5, ["a", "b"])], PROGRESS_SCHEMA)
    land(spark, source, [p(1, 1, 12, ["a", "b", "c"]), p(1, 2, 11, ["x"])], PROGRESS_SCHEMA)

    def run():
        live = stream.read_poll_stream(spark, source, PROGRESS_SCHEMA, files_per_trigger=1)
        stream.run_progress_stream(live, report, ckpt, build)
        return sorted(tuple(r) for r in stream.current_report(spark, report).collect())

    assert run() == [(1, 12, 3), (2, 5, 2)]
    land(spark, source, [p(2, 3, 4, ["old"]), p(2, 4, 6, [], ok=False), p(2, 5, 7, ["n", "e", "w", "!"])], PROGRESS_SCHEMA)
    assert run() == [(1, 12, 3), (2, 7, 4)]
    assert run() == [(1, 12, 3), (2, 7, 4)]


def test_progress_is_rebuilt_only_for_saves_with_a_newer_version(spark, tmp_dir, monkeypatch):
    """Repeated and older versions write no report rows, and no save costs a Python call."""
    monkeypatch.setattr(stream, "_accept_newer", None)
    at = iter(range(100))

    def p(save, version, slots):
        return (save, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=next(at)), True, version, ["p"], slots)

    source, report, ckpt = (os.path.join(tmp_dir, x) for x in ("source", "report", "ckpt"))
    for polls in ([p(1, 10, ["a"]), p(2, 5, ["a"]), p(3, None, ["a"])], [p(1, 10, ["b"]), p(2, 4, ["b"])], [p(1, 9, ["c"]), p(2, 6, ["c"]), p(2, 7, ["d"])]):
        land(spark, source, polls, PROGRESS_SCHEMA)
        live = stream.read_poll_stream(spark, source, PROGRESS_SCHEMA)
        stream.run_progress_stream(live, report, ckpt, lambda snaps: snaps.select("save_id", "last_modified", "slots"))
    written = sorted((r["batch_id"], r["save_id"], r["last_modified"], r["slots"]) for r in spark.read.parquet(report).collect())
    assert written == [(0, 1, 10, ["a"]), (0, 2, 5, ["a"]), (2, 2, 7, ["d"])]
