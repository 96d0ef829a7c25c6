"""Container decoding inside Spark tasks: gzip, zip, and any format for which the caller brings a decoder.

These helpers only decode bytes; Spark distributes the blobs, and the
operators in ``emberlog.operators.archives`` turn the results into tables.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

from emberlog.functions.formats import MAGIC_GZIP, MAGIC_ZIP, sniff_bytes

KNOWN_ROOT = "N:\\PRJ\\game\\root\\"  # member names under this root map to the install root
DRIVE_PREFIX = "N:"  # other names on this drive keep only their base name
HEAD_BYTES = 512  # bytes that tell a payload's format
KEPT_BYTES = 16 << 20  # payloads up to this size stay in memory; larger ones are decoded again when they are needed


@dataclass(frozen=True)
class Decoder:
    """How to open containers of one format, known by ``magic`` at ``offset``.

    ``members`` takes the container as a seekable stream and gives each member's name and a function that opens it as a stream.
    The name is None if the format wraps a single file. Members are read one after the other, so it should find them one by one.
    """

    name: str
    offset: int
    magic: bytes
    members: Callable[[BinaryIO], Iterator[tuple[str | None, Callable[[], BinaryIO]]]]

    def matches(self, head: bytes) -> bool:
        return head[self.offset:self.offset + len(self.magic)] == self.magic


def _gzip_member(stream: BinaryIO):
    yield None, lambda: gzip.GzipFile(fileobj=stream)


def _zip_members(stream: BinaryIO):
    with zipfile.ZipFile(stream) as archive:
        for info in archive.infolist():
            yield info.filename, lambda info=info: archive.open(info)


DECODERS = (Decoder("GZ", 0, MAGIC_GZIP, _gzip_member), Decoder("ZIP", 0, MAGIC_ZIP, _zip_members))


def payload_format(head: bytes, decoders: tuple[Decoder, ...] = DECODERS) -> str | None:
    """Label of a payload by the known signatures, else by those of the decoders."""
    return sniff_bytes(head) or next((d.name for d in decoders if d.matches(head)), None)


class Payload:
    """A stream that has been read once from end to end: its size, its first bytes, and a way to read it again.

    Reading it fails if it is damaged. Its memory doesn't grow with its size.
    """

    def __init__(self, opened: Callable[[], BinaryIO]):
        self.size, self.head, kept = 0, b"", io.BytesIO()
        stream = opened()
        while part := stream.read(1 << 20):
            self.size += len(part)
            self.head = (self.head + part)[:HEAD_BYTES] if len(self.head) < HEAD_BYTES else self.head
            kept = kept if self.size <= KEPT_BYTES else None
            if kept is not None:
                kept.write(part)
        self._kept, self._opened = kept, opened

    def open(self) -> BinaryIO:
        if self._kept is None:
            stream = self._opened()
            stream.seek(0)
            return stream
        self._kept.seek(0)
        return self._kept


def list_zip(data: bytes) -> list[dict]:
    """Members of a zip archive in directory order (raises on unreadable archives)."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        out = []
        for i, info in enumerate(zf.infolist()):
            out.append({
                "id": i,
                "path": info.filename,
                "name": info.filename.rsplit("\\", 1)[-1],
                "size": info.file_size,
                "compression": "deflated" if info.compress_type == zipfile.ZIP_DEFLATED else "stored",
                "flag": str(info.flag_bits),
            })
        return out


def zip_payload(data: bytes) -> bytes | None:
    """The zip archive in a payload: itself, or the inflated body of a gzip wrapper."""
    fmt = sniff_bytes(data)
    if fmt == "ZIP":
        return data
    if fmt == "GZ":
        inner = gzip.decompress(data)
        if sniff_bytes(inner) == "ZIP":
            return inner
    return None


def normalize_path(path: str) -> str:
    """Forward slashes, no repeated slashes, no '.' segments, lower case."""
    p = path.replace("\\", "/")
    p = re.sub(r"/{2,}", "/", p)
    parts = [s for s in p.split("/") if s != "."]
    return "/".join(parts).lower()


def member_path(container: str, name: str) -> str:
    """Output path of a binder member stored as ``name`` inside ``container``."""
    folder = container.rsplit("/", 1)[0] if "/" in container else ""
    if name.startswith(KNOWN_ROOT):
        dst = container.split("/", 1)[0] + "/" + name[len(KNOWN_ROOT):]
    elif name.startswith(DRIVE_PREFIX):
        dst = folder + "/" + name.rsplit("\\", 1)[-1]
    else:
        dst = folder + "/" + name
    return normalize_path(dst)


def sha(text: str) -> str:
    """Lower-case hex SHA-256 of UTF-8 text."""
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def strip_last_suffix(path: str) -> str:
    """The path without the last '.suffix' of its file name."""
    head, tail = posixpath.split(path)
    if "." in tail:
        tail = tail.rsplit(".", 1)[0]
    return posixpath.join(head, tail) if head else tail


def expanded(path: str, data: bytes, decoders: tuple[Decoder, ...] = DECODERS,
             keep: Callable[[str, Payload], dict] | None = None) -> Iterator[tuple[str, dict]]:
    """Everything found in one top-level blob, at any depth, one record at a time.

    Records are ('edge', lineage from a container to a member), ('error', a container or member that can't be read), and, with
    ``keep``, ('leaf', path and hash of a plain file with what ``keep`` returned for it). What surrounds an unreadable member is
    still found. A wrapper of another container adds no edge of its own.
    """
    by_name = {d.name: d for d in decoders}
    top = path.lower()

    def failed(where: str, e: Exception) -> tuple[str, dict]:
        return "error", dict(src_path=where, error=f"{type(e).__name__}: {e}")

    def walk(src: str, src_hash: str, parent: str | None, payload: Payload):
        own = src if parent else path
        method = payload_format(payload.head, decoders)
        try:
            for name, opened in by_name[method].members(payload.open()):
                dst = strip_last_suffix(src) if name is None else member_path(src, name)
                try:
                    member = Payload(opened)
                except Exception as e:
                    yield failed(own if name is None else dst, e)
                    continue
                fmt = payload_format(member.head, decoders)
                if name is None and fmt in by_name:
                    yield from walk(src, src_hash, parent, member)
                    continue
                dst_hash = sha(src_hash + "::" + dst)
                yield "edge", dict(parent_hash=parent, src_path=src, src_hash=src_hash, dst_path=dst, dst_hash=dst_hash, original_path=name,
                                   size=None if name is None else member.size, method=method, fmt=fmt)
                if fmt in by_name:
                    yield from walk(dst, dst_hash, src_hash, member)
                elif keep:
                    yield "leaf", dict(path=dst, hash=dst_hash) | keep(dst, member)
        except Exception as e:
            yield failed(own, e)

    payload = Payload(lambda: io.BytesIO(data))
    if payload_format(payload.head, decoders) in by_name:
        yield from walk(top, sha(top), None, payload)


def expand(path: str, data: bytes, decoders: tuple[Decoder, ...] = DECODERS, keep: Callable[[str, Payload], dict] | None = None) -> tuple[list[dict], ...]:
    """The edges, leaves and errors of one blob as lists; see :func:`expanded`."""
    found = {"edge": [], "leaf": [], "error": []}
    for kind, row in expanded(path, data, decoders, keep):
        found[kind].append(row)
    return tuple(found.values())
