"""Writing payloads to files from Spark tasks, safely under retries.

Files go to any file system that pyarrow has a driver for (mounted disks,
HDFS, S3 and others), named by a path or URI. Each is written under a temporary
name and then renamed, so a reader never sees a partial file.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
from typing import BinaryIO

from pyspark.sql import DataFrame

WRITE_SCHEMA = "path string, status string, on_disk_size bigint, error string"
LONGEST_NAME = 255  # bytes of a file name that common file systems allow


def open_store(location: str):
    """The pyarrow file system of a path or URI, and the path in it. Fails if there is no driver for its scheme."""
    import pyarrow as pa
    from pyarrow import fs

    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", location) or location.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath("/" + location[5:].lstrip("/") if location.startswith("file:") else location)
    try:
        return fs.FileSystem.from_uri(location)
    except (pa.ArrowException, OSError) as e:
        raise ValueError(f"no file system for {location}: {e}") from e


def _disk_name(name: str) -> str:
    """A file name short enough for the disk: long ones keep their start and ending around a hash."""
    if len(name.encode()) <= LONGEST_NAME:
        return name
    stem, ending = os.path.splitext(name)
    return f"{stem[:40]}~{hashlib.sha256(name.encode()).hexdigest()[:32]}{ending[:10]}"


def _relative_target(rel: str | None) -> str | None:
    """Path below the root, or None when ``rel`` is absolute or has a '..' segment."""
    if rel is None or rel.startswith("/") or rel.startswith("\\") or (len(rel) > 1 and rel[1] == ":"):
        return None
    parts = rel.replace("\\", "/").split("/")
    if any(p == ".." for p in parts):
        return None
    return "/".join(_disk_name(p) for p in parts if p not in ("", "."))


class FileSink:
    """A folder that one run writes files to.

    Files older than the run are kept and reported as 'skipped'. Younger ones were written by an earlier attempt of
    the same task, so they count as 'written' again, and statuses stay the same however often a task runs. The start
    of the run is taken from the folder's own clock.
    """

    def __init__(self, root: str):
        self.root = root
        self.staging = f".staged-{uuid.uuid4().hex}"
        store, base = open_store(root)
        store.create_dir(base, recursive=True)
        marker = f"{base}/.{uuid.uuid4().hex}.start"
        with store.open_output_stream(marker) as f:
            f.write(b"start")
        self.started = store.get_file_info(marker).mtime_ns
        store.delete_file(marker)

    def write(self, rel: str | None, data: bytes | None) -> tuple[str, int | None, str | None]:
        """Write one payload; returns ``(status, size on disk, error)``."""
        below = _relative_target(rel)
        if below is None:
            return "rejected", None, "path leaves the root"
        found = self._existing(below)
        if found:
            return found
        partial = f"{below.rpartition('/')[0]}/.{uuid.uuid4().hex}.partial".lstrip("/")
        _, error = self._put(partial, io.BytesIO(data or b""))
        status = ("failed", None, error) if error else self.publish(rel, partial)
        if status[0] == "failed":
            self._remove(partial)
        return status

    def stage(self, stream: BinaryIO) -> tuple[str, int | None, str | None]:
        """Write a stream of any size to a name of its own in this run's folder; returns ``(name, size, error)``."""
        partial = f"{self.staging}/{uuid.uuid4().hex}"
        return partial, *self._put(partial, stream)

    def publish(self, rel: str | None, partial: str) -> tuple[str, int | None, str | None]:
        """Give a staged file its path; returns the same as :meth:`write`."""
        below = _relative_target(rel)
        store, base = open_store(self.root)
        if below is None:
            return "rejected", None, "path leaves the root"
        try:
            found = self._existing(below)
            if found:
                return found
            target = f"{base}/{below}"
            store.create_dir(target.rpartition("/")[0], recursive=True)
            store.move(f"{base}/{partial}", target)
            return "written", store.get_file_info(target).size, None
        except Exception as e:
            return "failed", None, f"{type(e).__name__}: {e}"

    def finish(self) -> None:
        """Remove this run's folder of staged files, with those that weren't published."""
        from pyarrow import fs

        store, base = open_store(self.root)
        if store.get_file_info(f"{base}/{self.staging}").type == fs.FileType.Directory:
            store.delete_dir(f"{base}/{self.staging}")

    def _put(self, partial: str, stream: BinaryIO) -> tuple[int | None, str | None]:
        store, base = open_store(self.root)
        size = 0
        try:
            store.create_dir(f"{base}/{partial}".rpartition("/")[0], recursive=True)
            with store.open_output_stream(f"{base}/{partial}") as f:
                while part := stream.read(1 << 20):
                    f.write(part)
                    size += len(part)
            return size, None
        except Exception as e:
            return None, f"{type(e).__name__}: {e}"

    def _existing(self, below: str) -> tuple[str, int, None] | None:
        from pyarrow import fs

        store, base = open_store(self.root)
        found = store.get_file_info(f"{base}/{below}")
        if found.type != fs.FileType.File:
            return None
        return "skipped" if found.mtime_ns < self.started else "written", found.size, None

    def _remove(self, partial: str) -> None:
        """Remove what is left of a file that this call of :meth:`write` couldn't finish."""
        from pyarrow import fs

        store, base = open_store(self.root)
        if store.get_file_info(f"{base}/{partial}").type == fs.FileType.File:
            store.delete_file(f"{base}/{partial}")


def sink_blobs(blobs: DataFrame, root: str, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Write every payload under ``root`` (a folder every executor can reach).

    Returns one row per input path with status 'written', 'skipped' (the file
    existed before this call; its size is reported), 'rejected' (the path would leave
    the root) or 'failed' (with the error). Of rows that share a path, any one is
    written. The writing happens when the result is evaluated.
    """
    from emberlog.sources.arrow_rows import arrow_schema, to_batch

    schema, sink = arrow_schema(WRITE_SCHEMA), FileSink(root)

    def write(batches):
        for batch in batches:
            out = []
            for rel, data in zip(batch.column(path_col), batch.column(content_col)):
                status, size, error = sink.write(rel.as_py(), data.as_py())
                out.append(dict(path=rel.as_py(), status=status, on_disk_size=size, error=error))
            if out:
                yield to_batch(out, schema)

    return blobs.select(path_col, content_col).mapInArrow(write, WRITE_SCHEMA)
