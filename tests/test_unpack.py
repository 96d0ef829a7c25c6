"""Unpacked files, save histories and download lists against plain statements over whole tables."""

import gzip
import hashlib
import io as streams
import os
import struct
import tarfile
import zipfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlog.operators import archives
from emberlog.operators.unpack import convert_textures, unpack_files
from emberlog.plans import assets, catalogs, io, params, snapshots
from emberlog.plans.common import Game
from emberlog.sources import containers
from emberlog.sources.containers import Decoder
from emberlog.sources.files import FileSink, open_store, sink_blobs
from emberlog.sources.images import UnsupportedTexture, dds_to_rgba


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def rows(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def test_a_repeated_write_keeps_its_status(spark, tmp_dir):
    sink = FileSink(tmp_dir)
    assert [sink.write("a/b", b"x")[0] for _ in range(2)] == ["written", "written"]
    assert FileSink(tmp_dir).write("a/b", b"x") == ("skipped", 1, None)
    files = sink_blobs(spark.createDataFrame([("c", b"y"), ("a/b", b"x")], "path string, content binary"), tmp_dir)
    for _ in range(2):
        assert {r["path"]: r["status"] for r in files.collect()} == {"c": "written", "a/b": "skipped"}
    assert sink.write("n" * 300 + ".txt", b"z")[0] == "written"


def test_unknown_schemes_fail_before_anything_is_written():
    with pytest.raises(ValueError, match="no file system"):
        open_store("madeup://host/folder")


def test_unpack_archives(spark, root, tmp_dir):
    data, paths = defaultdict(dict), {r["name_hash"]: r["path"] for r in rows(spark, root, "path_hashes")}
    for r in rows(spark, root, "archive_data"):
        for i, b in enumerate(r["content"]):
            data[r["pack"]][r["piece_offset"] + i] = b
    wanted, files = [], {}
    for r in sorted(rows(spark, root, "archive_entries"), key=lambda r: (r["pack"], r["file_offset"], r["padded_size"])):
        path = paths.get(r["name_hash"])
        target = path and f"{r['pack'].split('/')[0]}/{path}".replace("//", "/")
        content = [data[r["pack"]].get(r["file_offset"] + i) for i in range(r["padded_size"])]
        status = "unnamed" if path is None else "skipped" if target in files else "failed" if None in content else "written"
        if status == "written":
            files[target] = bytes(content)
        there = (len(files[target]), hashlib.sha256(files[target]).hexdigest()) if status in ("written", "skipped") else (None, None)
        wanted.append((r["pack"], r["name_hash"], r["file_offset"], path, target, status, *there))
    found = io.unpack_archives(spark, root, tmp_dir).collect()
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    for target, content in files.items():
        with open(os.path.join(tmp_dir, target), "rb") as f:
            assert f.read() == content
    again = io.unpack_archives(spark, root, tmp_dir)
    assert again.where("status = 'written'").count() == 0


def test_unpacked_leaves_are_on_disk(spark, root, tmp_dir):
    found = io.unpack_files(spark, root, tmp_dir).collect()
    assert found and {r["status"] for r in found} <= {"written", "conflict"}
    for r in found:
        if r["status"] == "written":
            with open(os.path.join(tmp_dir, r["path"]), "rb") as f:
                assert hashlib.sha256(f.read()).hexdigest() == r["sha256"]


def test_boss_first_defeats(spark, root):
    bosses = Game(spark, root).flag_catalog.where("kind = 'boss'").collect()
    versions = defaultdict(dict)
    for r in sorted(rows(spark, root, "save_snapshots"), key=lambda r: r["polled_at"]):
        if r["exists"] and r["profiles"] is not None and r["last_modified"] is not None:
            versions[r["save_id"]].setdefault(r["last_modified"], r)
    wanted = {}
    for save, polls in versions.items():
        before = {}
        for version, r in sorted(polls.items()):
            for slot, (profile, data) in enumerate(zip(r["profiles"], r["slots"] or [])):
                bits = data["event_flags"] or b""
                for b in bosses:
                    if b["offset"] is not None and b["offset"] < len(bits) and bits[b["offset"]] & b["bit_mask"]:
                        wanted.setdefault((save, slot, b["id"]), (version, before.get(slot), profile["level"], profile["seconds_played"]))
                before[slot] = version
    assert {tuple(r)[:3]: tuple(r)[3:] for r in snapshots.boss_first_defeats(spark, root).collect()} == wanted


def test_icon_download_list(spark, root):
    urls = dict(map(tuple, assets.extract_image_url(spark, root).collect()))
    held, asked = {r["path"] for r in rows(spark, root, "blobs")}, defaultdict(list)
    for r in sorted(rows(spark, root, "fetch_log"), key=lambda r: (r["requested_at"], r["request_id"])):
        asked[r["path"]].append((r["status"], urls.get(r["request_id"]) if r["status"] == 200 else None))
    wanted = set()
    for path, log in asked.items():
        if "inst00000/" + path not in held:
            url, last = next((u for _, u in reversed(log) if u), None), log[-1][0]
            wanted.add((path, len(log), last, url, "ready" if url else "no_image" if last == 200 else "failed"))
    assert set(map(tuple, assets.icon_download_list(spark, root).collect())) == wanted


def test_set_flags_are_listed_in_id_order(spark, root):
    listed = snapshots.enrich_flag_ids(spark, root).collect()
    flags = defaultdict(list)
    for r in snapshots.flags_set(spark, root).collect():
        flags[r["save_id"], r["slot"], r["kind"]].append(r["id"])
    assert sorted(tuple(r)[:5] for r in listed) == sorted((*k, i, n) for k, ids in flags.items() for n, i in enumerate(sorted(ids)))


def test_published_records_equal_decoded_fields(spark, root, tmp_dir):
    flat = io.write_param_tables(spark, root, tmp_dir).select("table_name", "version", "id", "row_name", F.inline("fields"))
    assert sorted(map(str, flat.collect())) == sorted(str(r).replace("field=", "name=") for r in params.decode_param_tables(spark, root).collect())


def test_bundles_hold_all_languages_in_one_document(spark, root):
    import json

    for r in catalogs.published_bundles(spark, root).collect():
        document = json.loads(r["document"])
        assert r["count"] == document["count"] == len(document["data"]) > 0
        assert set(document["text"]) == {"zhocn", "jpnjp", "engus"}
        assert all(set(f) == ({"name", "map_name"} if r["catalog"] in ("site", "boss") else {"name"}) for f in document["text"].values())


def damaged_zip():
    """A zip of three files made for these tests; the second one's checksum is wrong on purpose."""
    data = streams.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name in ("one.txt", "two.txt", "three.txt"):
            z.writestr(name, f"text of {name}")
    return data.getvalue().replace(b"text of two.txt", b"text of tWo.txt")


def test_readable_members_of_a_damaged_archive_are_kept(spark, tmp_dir):
    blobs = spark.createDataFrame([("inst/a.zip", damaged_zip())], "path string, content binary")
    records = archives.expansion_records(blobs)
    assert {r["dst_path"] for r in archives.lineage_edges(records).collect()} == {"inst/one.txt", "inst/three.txt"}
    assert [r["path"] for r in archives.quarantine(records, "src_path").collect()] == ["inst/two.txt"]
    found = unpack_files(blobs, tmp_dir).collect()
    assert {(r["path"], r["status"]) for r in found} == {("inst/one.txt", "written"), ("inst/three.txt", "written")}
    assert sorted(os.listdir(tmp_dir)) == ["inst"] and sorted(os.listdir(f"{tmp_dir}/inst")) == ["one.txt", "three.txt"]


def test_a_decoder_from_outside_adds_a_format(spark, tmp_dir):
    def members(stream):
        with tarfile.open(fileobj=stream, mode="r:") as archive:
            for m in archive:
                if m.isfile():
                    yield m.name, lambda m=m: archive.extractfile(m)

    def tar(files):
        data = streams.BytesIO()
        with tarfile.open(fileobj=data, mode="w") as archive:
            for name, content in files.items():
                entry = tarfile.TarInfo(name)
                entry.size = len(content)
                archive.addfile(entry, streams.BytesIO(content))
        return data.getvalue()

    decoder = Decoder("TAR", 257, b"ustar", members)
    inner = tar({"deep.lua": b"\x1bLua"})
    content = tar({"a.tar.gz": gzip.compress(inner), "b.zip": damaged_zip(), "n" * 240: b"x", "sub/inner.tar": inner})
    blobs = spark.createDataFrame([("inst/all.tar", content), ("inst/plain", b"ustar")], "path string, content binary")
    assert archives.expansion_records(blobs).count() == 0
    edges = {(r["src_path"], r["dst_path"]): r for r in archives.lineage_edges(archives.expansion_records(blobs, [decoder])).collect()}
    assert {k[1] for k in edges} == {"inst/a.tar.gz", "inst/b.zip", "inst/" + "n" * 240, "inst/sub/inner.tar", "inst/deep.lua", "inst/sub/deep.lua",
                                     "inst/one.txt", "inst/three.txt"}
    top, nested = edges["inst/all.tar", "inst/a.tar.gz"], edges["inst/a.tar.gz", "inst/deep.lua"]
    assert (top["method"], top["parent_hash"], top["fmt"], nested["method"], nested["fmt"]) == ("TAR", None, "GZ", "TAR", "LUA")
    assert nested["src_hash"] == top["dst_hash"] and nested["parent_hash"] == top["src_hash"]
    assert {r["status"] for r in unpack_files(blobs, tmp_dir, [decoder]).collect()} == {"written"}
    with open(f"{tmp_dir}/inst/{'n' * 240}", "rb") as f:
        assert f.read() == b"x"


def test_large_members_are_never_held_whole(monkeypatch):
    # Two containers inside each other, larger than what may be kept in memory.
    monkeypatch.setattr(containers, "KEPT_BYTES", 1000)
    inner, outer = streams.BytesIO(), streams.BytesIO()
    with zipfile.ZipFile(inner, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("zeros", bytes(3_000_000))
        z.writestr("last", b"end")
    with zipfile.ZipFile(outer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("inner.zip", inner.getvalue() + b"")
        z.writestr("z.gz", gzip.compress(gzip.compress(bytes(5000))))
    held = []
    edges, leaves, errors = containers.expand("a", outer.getvalue(), keep=lambda path, leaf: {"size": leaf.size, "held": held.append(leaf._kept)})
    assert not errors and {(r["path"], r["size"]) for r in leaves} == {("/zeros", 3_000_000), ("/last", 3), ("/z", 5000)}
    assert len(edges) == 5 and sum(h is not None for h in held) == 1


def plain_block(block, x, y):
    """One pixel of a compressed block, by the formats' definitions."""
    code = int.from_bytes(block[-4:], "little") >> 2 * (4 * y + x) & 3
    first, second = (int.from_bytes(block[i:i + 2], "little") for i in (len(block) - 8, len(block) - 6))
    widen = lambda c: [(c >> 11) * 8 + (c >> 13), (c >> 5 & 63) * 4 + (c >> 9 & 3), (c & 31) * 8 + (c >> 2 & 7)]
    a, b, full = widen(first), widen(second), first > second or len(block) == 16
    if code < 2:
        pixel = [*(a, b)[code], 255]
    elif full:
        pixel = [*[(2 * p + q) // 3 if code == 2 else (p + 2 * q) // 3 for p, q in zip(a, b)], 255]
    else:
        pixel = [*[(p + q) // 2 for p, q in zip(a, b)], 255] if code == 2 else [0] * 4
    if len(block) == 16:
        p, q, code = block[0], block[1], int.from_bytes(block[2:8], "little") >> 3 * (4 * y + x) & 7
        steps = 7 if p > q else 5
        pixel[3] = p if code == 0 else q if code == 1 else {6: 0, 7: 255}[code] if steps == 5 and code > 5 else ((steps + 1 - code) * p + (code - 1) * q) // steps
    return pixel


@pytest.mark.parametrize("code, size", [(b"DXT1", 8), (b"DXT5", 16)])
def test_block_textures(code, size):
    # Random blocks, an image that isn't a multiple of a block, and a texture that ends too early.
    width, height, blocks = 10, 7, np.random.default_rng(8).integers(0, 256, (6, size), np.uint8)
    header = struct.pack("<4s4I", b"DDS ", 124, 0, height, width).ljust(80, b"\0") + struct.pack("<I4s", 4, code)
    data = header.ljust(128, b"\0") + blocks.tobytes()
    assert dds_to_rgba(data, blocks=True)[2].tolist() == [
        [plain_block(blocks[y // 4 * 3 + x // 4].tobytes(), x % 4, y % 4) for x in range(width)] for y in range(height)]
    for wrong in (data[:-1], data.replace(code, b"DXT3")):
        with pytest.raises(UnsupportedTexture):
            dds_to_rgba(wrong, blocks=True)
    with pytest.raises(UnsupportedTexture):
        dds_to_rgba(data)


def test_textures_are_written_and_logged(spark, tmp_dir):
    header = struct.pack("<4s4I", b"DDS ", 124, 0, 4, 4).ljust(80, b"\0") + struct.pack("<I4s", 4, b"DXT1")
    red = header.ljust(128, b"\0") + struct.pack("<HHI", 0xF800, 0, 0)
    log = convert_textures(spark.createDataFrame([("a.png", red), ("b.png", b"text"), ("c.png", None)], "path string, content binary"), tmp_dir, blocks=True)
    found = {r["path"]: r for r in log.collect()}
    assert (found["a.png"]["status"], found["a.png"]["pixels_sha256"]) == ("written", hashlib.sha256(b"\xff\0\0\xff" * 16).hexdigest())
    assert {found[p]["status"] for p in ("b.png", "c.png")} == {"failed"} and os.listdir(tmp_dir) == ["a.png"]
