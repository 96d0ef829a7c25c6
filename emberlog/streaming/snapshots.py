"""Keeping save reports current as new snapshot versions stream in.

The stream is a folder of Parquet files of polls (one file per landing, in
arrival order). A save's snapshot is accepted only when its version is
strictly newer than the last accepted one; a failed load or missing file
keeps the previous version. Both jobs are restartable from their checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from emberlog.session import cut_lineage

ACCEPTED_SCHEMA = "save_id bigint, last_modified bigint, polled_at timestamp_ntz"
VERSION_STATE_SCHEMA = "last_modified bigint"


def read_poll_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the poll files landed in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def loaded_polls(polls: DataFrame) -> DataFrame:
    """Polls that carry a successfully loaded snapshot."""
    return polls.filter(F.col("exists") & F.col("profiles").isNotNull())


def _rising(polls, last):
    """The polls whose version beats ``last`` and all earlier ones, in poll order. Those without a version never do."""
    import numpy as np

    known = polls["last_modified"].notna().to_numpy()
    places, versions = np.flatnonzero(known), polls["last_modified"].to_numpy()[known].astype("int64")
    order = np.lexsort((versions, polls["polled_at"].to_numpy()[known]))
    places, versions = places[order], versions[order]
    beats = np.ones(len(versions), bool) if last is None else versions > last
    beats[1:] &= versions[1:] > np.maximum.accumulate(versions)[:-1]
    return polls.take(places[beats])


def _accept_newer(key, pdfs, state):
    """Per save: accept rows whose version beats the last accepted one, in poll order. Rows without a version never do.

    A save's polls come in Arrow batches of any order. A poll that one batch rules out stays out whatever else comes, so only
    those still in question are held. Most saves have few polls, so the work per save is kept to a few array steps.
    """
    import pandas as pd

    last, rising = state.get[0] if state.exists else None, None
    for polls in pdfs:
        found = _rising(polls if rising is None else pd.concat([rising, polls]), last)
        rising = found if len(found) else rising
    if rising is not None:
        state.update((int(rising["last_modified"].iloc[-1]),))
        yield rising.assign(save_id=key[0], last_modified=rising["last_modified"].astype("int64"))


def accepted_versions(polls: DataFrame) -> DataFrame:
    """Streaming accepted ``(save_id, last_modified, polled_at)`` rows.

    State is one long per save (the last accepted version), kept in the
    checkpoint without timeout, so a late older version is always rejected.
    Only three light columns reach the Python state function; snapshots'
    bitmaps never do.
    """
    light = loaded_polls(polls).select("save_id", "last_modified", "polled_at")
    return light.groupBy("save_id").applyInPandasWithState(
        _accept_newer, ACCEPTED_SCHEMA, VERSION_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_to_table(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Run a stream over everything available now into a Parquet table, then stop."""
    q = (
        stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode(mode).trigger(availableNow=True).start()
    )
    q.awaitTermination()


# ---------------------------------------------------------------- progress report


def current_report(spark: SparkSession, report: str) -> DataFrame:
    """The served report: per save, the rows of its highest version."""
    df = spark.read.parquet(report)
    top = df.groupBy("save_id").agg(F.max("last_modified").alias("__top"))
    return df.join(top, "save_id").filter(F.col("last_modified") == F.col("__top")).drop("__top", "batch_id")


def run_progress_stream(polls: DataFrame, report: str, checkpoint: str, build: Callable[[DataFrame], DataFrame]) -> None:
    """Keep a versioned per-save report current over everything available now, then stop.

    The newest version of each save, and when it came in, is the stream's state: a plain maximum, so no batch reads what
    earlier ones wrote, and saves cost no Python calls. Only light columns pass through it. A batch takes the saves whose
    newest version came in with it, opens just the files that hold those, and ``build`` makes their report rows. They are written under ``batch_id=<id>`` with overwrite, so a replayed batch rewrites the
    same partition. Readers take, per save, the rows of its highest version.
    """
    import os
    from urllib.parse import unquote

    from emberlog.operators.snapshots import latest_snapshots

    schema = polls.schema
    arrived = F.unix_micros(F.current_timestamp())  # in a stream, the time of the batch
    # Of equal versions the first to arrive stays, so a repeated version changes nothing.
    newest_poll = F.struct("last_modified", (-arrived).alias("before"), F.col("_metadata.file_path").alias("file"))
    known = loaded_polls(polls).where(F.col("last_modified").isNotNull())
    newest_polls = known.select("save_id", newest_poll.alias("poll")).groupBy("save_id").agg(F.max("poll").alias("poll"))
    accepted = newest_polls.where(F.col("poll.before") == -arrived).select("save_id", "poll.last_modified", "poll.file")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = cut_lineage(batch)
        files = [unquote(r["file"]) for r in newest.select("file").distinct().collect()]
        landed = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
        rows = build(latest_snapshots(landed).join(newest.select("save_id", "last_modified"), ["save_id", "last_modified"], "left_semi"))
        rows.write.mode("overwrite").parquet(os.path.join(report, f"batch_id={batch_id}"))

    q = accepted.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
