"""Round trips of files written and read back: blobs, message JSON, catalog CSV."""

import json
import os

from emberlog.sources import files as fs
from emberlog.sources import text_files as tf


def test_sink_blobs_writes_rejects_and_skips(spark, tmp_dir):
    rows = [("a/b.bin", b"\x00\x01"), ("empty.txt", b""), ("../escape", b"x"), ("/abs/path", b"x"),
            ("c/../d", b"x"), ("ünï/ß.dat", "é".encode())]
    df = spark.createDataFrame(rows, "path string, content binary")
    first = {r["path"]: (r["status"], r["on_disk_size"]) for r in fs.sink_blobs(df, tmp_dir).collect()}
    assert first == {"a/b.bin": ("written", 2), "empty.txt": ("written", 0), "../escape": ("rejected", None),
                     "/abs/path": ("rejected", None), "c/../d": ("rejected", None), "ünï/ß.dat": ("written", 2)}
    with open(os.path.join(tmp_dir, "a", "b.bin"), "rb") as f:
        assert f.read() == b"\x00\x01"
    second = {r["path"]: r["status"] for r in fs.sink_blobs(df, tmp_dir).collect()}
    assert {p: s for p, s in second.items() if first[p][0] == "written"} == {
        "a/b.bin": "skipped", "empty.txt": "skipped", "ünï/ß.dat": "skipped"}
    leftovers = [n for _, _, names in os.walk(tmp_dir) for n in names if n.endswith(".partial")]
    assert leftovers == []


def test_message_json_round_trip(spark, tmp_dir):
    # Texts made up for the test: CJK, quotes, line breaks, null and a repeated id.
    entries = spark.createDataFrame([
        ("msg/zhocn/Place.json", 1, 5, "乙\n\"引号\""), ("msg/zhocn/Place.json", 0, 5, "甲"),
        ("msg/engus/Place_dlc01.json", 0, 7, None), ("msg/engus/Empty.json", 0, 9, None),
    ], "path string, position int, id long, text string")
    docs = {r["path"]: r for r in tf.message_documents(entries).collect()}
    assert json.loads(docs["msg/zhocn/Place.json"]["document"]) == [{"id": 5, "text": "甲"}, {"id": 5, "text": "乙\n\"引号\""}]
    assert "\\u" not in docs["msg/zhocn/Place.json"]["document"]
    assert json.loads(docs["msg/engus/Empty.json"]["document"]) == [{"id": 9, "text": None}]
    tf.sink_message_json(entries, tmp_dir).collect()
    back = tf.scan_message_json(spark, tmp_dir)
    assert dict(back.dtypes)["text"] == "string"
    got = sorted(tuple(r) for r in back.select("path", "position", "id", "text", "lang", "file").collect())
    want = sorted((p, pos, i, t, p.split("/")[1], p.split("/")[2][:-5]) for p, pos, i, t in
                  [tuple(r) for r in entries.collect()])
    assert got == want


def test_csv_quoting_and_typed_round_trip(spark, tmp_dir):
    # Values made up for the test: commas, quotes, line breaks, empty strings, nulls and CJK.
    df = spark.createDataFrame([
        (1, 2.5, 'a,"b"', "x\ny"), (2, None, "", None), (3, -0.125, "甲乙", " pad "), (None, 1e-07, None, ""),
    ], "id long, pos double, name string, other string")
    recs = tf.csv_records(df).collect()
    assert recs[0]["is_header"] and recs[0]["line"] == '"id","pos","name","other"'
    lines = sorted(r["line"] for r in recs[1:])
    assert '1,2.5,"a,""b""","x\ny"' in lines and '2,,"",' in lines
    tf.write_csv(df, tmp_dir, files=2)
    back = tf.scan_csv_typed(spark, tmp_dir, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _dds(width, height, pixels, fourcc=None):
    """A small uncompressed texture built for the test (BGRA byte order, alpha present)."""
    import struct

    header = struct.pack("<4I", 124, 0x100F, height, width) + struct.pack("<3I", width * 4, 0, 1) + b"\x00" * 44
    if fourcc:
        pf = struct.pack("<2I4s5I", 32, 0x4, fourcc, 0, 0, 0, 0, 0)
    else:
        pf = struct.pack("<2I4s5I", 32, 0x41, b"\x00" * 4, 32, 0x00FF0000, 0x0000FF00, 0x000000FF, 0xFF000000)
    caps = struct.pack("<5I", 0x1000, 0, 0, 0, 0)
    return b"DDS " + header + pf + caps + pixels


def test_convert_icons_writes_pngs_and_logs_failures(spark, tmp_dir):

    import zlib

    from emberlog.operators.assets import convert_icons

    # Textures made up for the test: one valid, one block-compressed, one deliberately truncated.
    good = _dds(2, 1, bytes([10, 20, 30, 255, 1, 2, 3, 4]))
    blobs = spark.createDataFrame([
        ("i/menu/hi/00_solo/MENU_Knowledge_00001.dds", good),
        ("i/menu/hi/00_solo/MENU_Knowledge_00002.dds", _dds(4, 4, b"\x00" * 16, fourcc=b"DXT1")),
        ("i/menu/hi/00_solo/MENU_Knowledge_00003.dds", b"DDS " + b"\x00" * 60),
    ], "path string, content binary")
    manifest = spark.createDataFrame([(1, "icons/icon_00001.png", "converted"), (2, "icons/icon_00002.png", "converted"),
                                      (3, "icons/icon_00003.png", "converted"), (4, "icons/icon_00004.png", "existing")],
                                     "icon_id long, path string, status string")
    got = {r["icon_id"]: (r["status"], r["error"]) for r in convert_icons(manifest, blobs, "i", tmp_dir).collect()}
    assert got[1] == ("written", None)
    assert got[2][0] == "failed" and "block-compressed" in got[2][1]
    assert got[3][0] == "failed" and 4 not in got
    png = open(os.path.join(tmp_dir, "icons", "icon_00001.png"), "rb").read()
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    idat = png[png.index(b"IDAT") + 4: png.index(b"IEND") - 8]
    assert zlib.decompress(idat) == bytes([0, 30, 20, 10, 255, 3, 2, 1, 4])
