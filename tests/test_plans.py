"""Physical plan checks: bitmaps are never shuffled and no row-at-a-time Python runs."""

import re

import pytest

from emberlog.plans import snapshots as snap


def exchange_inputs(df) -> list[str]:
    """The input column lists of every exchange in the final adaptive plan."""
    df.collect()
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Exchange") or b.startswith("ShuffleQueryStage")]


@pytest.mark.parametrize("query", [snap.progress_counts, snap.flags_set, snap.flag_matrix, snap.progress_report,
                                   snap.boss_clear_rates, snap.latest_snapshots, snap.zip_slots])
def test_no_exchange_carries_bitmaps(spark, sf001, query):
    df = query(spark, sf001)
    for block in exchange_inputs(df):
        assert "slots" not in block and "event_flags" not in block and "bitmap" not in block, block[:400]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [snap.progress_report, snap.selected_slot_info, snap.equipment_report, snap.boss_clear_rates])
def test_snapshot_contents_are_read_once(spark, sf001, query):
    text = spark._jvm.PythonSQLUtils.explainString(query(spark, sf001)._jdf.queryExecution(), "formatted")
    scans = [b for b in re.split(r"\n\(\d+\) ", text) if b.startswith("Scan parquet") and "slots:array" in b]
    assert len(scans) == 1


def test_game_content_is_shared_per_folder_and_released(spark, sf001):
    from emberlog.plans.common import Game, release

    first = Game(spark, sf001).messages
    assert Game(spark, sf001).messages is first
    assert first.storageLevel.useMemory or first.storageLevel.useDisk
    release(spark, sf001)
    assert not (first.storageLevel.useMemory or first.storageLevel.useDisk)
    assert Game(spark, sf001).messages is not first
