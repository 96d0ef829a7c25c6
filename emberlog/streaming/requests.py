"""Deduplicating download requests: a URL already pending is not requested again.

A request is accepted unless an accepted request for the same URL lies in
the window of ``window_seconds`` up to it. Per URL the state is the time of
the last accepted request; it expires once the event-time watermark has
passed the end of that request's window, so state stays bounded by the URLs
requested within one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

PENDING_SECONDS = 600  # how long a requested URL stays pending
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz, path string, url string"
PENDING_STATE_SCHEMA = "last_accepted_micros bigint"


def _accept_requests(window_seconds: int):
    window = window_seconds * 1_000_000

    def fn(key, pdfs, state):
        import pandas as pd

        if state.hasTimedOut:
            state.remove()
            return
        last = int(state.get[0]) if state.exists else None
        out = []
        rows = pd.concat(list(pdfs)).sort_values(["event_micros", "request_id"])  # over all Arrow batches of the URL
        for rid, wall, path, url, at in rows[["request_id", "requested_at", "path", "url", "event_micros"]].itertuples(index=False):
            at = int(at)
            if last is None or not (at - window < last <= at):
                last = at if last is None else max(last, at)
                out.append((rid, wall, path, url))
        if last is not None:
            state.update((last,))
            state.setTimeoutTimestamp((last + window) // 1000)
        if out:
            yield pd.DataFrame(out, columns=["request_id", "requested_at", "path", "url"])

    return fn


def dedup_requests(requests: DataFrame, window_seconds: int = PENDING_SECONDS) -> DataFrame:
    """Streaming accepted requests ``(request_id, requested_at, path, url)``.

    ``requested_at`` is a wall-clock time read as UTC: its microseconds since
    the epoch (independent of the session's time zone) are the event time,
    with a watermark of the window. Per URL the state is the last accepted
    request's time; it times out when the watermark passes its pending window.
    The original ``requested_at`` is returned.
    """
    wall = F.col("requested_at").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)
    events = requests.select(
        "request_id", wall.alias("requested_at"), "path", "url",
        micros.alias("event_micros"), F.timestamp_micros(micros).alias("event_time"),
    ).withWatermark("event_time", f"{window_seconds} seconds")
    return events.groupBy("url").applyInPandasWithState(
        _accept_requests(window_seconds), REQUEST_SCHEMA, PENDING_STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
