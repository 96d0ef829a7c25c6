"""Container expansion, member paths, lineage, browsing and parameter decoding."""

import gzip
import os
import io
import struct
import zipfile

from pyspark.sql import functions as F

from emberlog.operators import archives as arc
from emberlog.operators import params as prm
from emberlog.sources.containers import member_path as py_member_path


def make_zip(members, compress=zipfile.ZIP_DEFLATED):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=compress) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def blobs(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary")


def nested_blobs(spark):
    # Containers made up for the test, including deliberately truncated zip and gzip payloads.
    inner = make_zip([("N:\\PRJ\\game\\root\\chr\\c1\\tex.dds", b"DDS \x00\x00"), ("plain.lua", b"\x1bLua")])
    outer = make_zip([
        ("N:\\other\\deep\\inner.bnd", inner),
        ("N:\\other\\model.flver.gz", gzip.compress(b"FLVER\x00body")),
        ("Sub\\.\\X.TXT", b"#BOMhello"),
    ])
    return blobs(spark, [
        ("inst00000/chr/c1/Outer.chrbnd.gz", gzip.compress(outer)),
        ("inst00000/map/m1/plain.mtd", b"x" * 44 + b"MTD "),
        ("inst00000/map/m1/broken.bnd", b"PK\x03\x04truncated"),
        ("inst00000/map/m1/broken.gz", gzip.compress(b"some text")[:12]),
        ("inst00000/map/empty.bin", b""),
    ])


def test_expansion_edges_and_lineage(spark):
    recs = arc.expansion_records(nested_blobs(spark))
    edges = arc.lineage_edges(recs)
    rows = {r["dst_path"]: r for r in edges.collect()}
    assert set(rows) == {
        "inst00000/chr/c1/inner.bnd", "inst00000/chr/c1/model.flver.gz", "inst00000/chr/c1/sub/x.txt",
        "inst00000/chr/c1/tex.dds", "inst00000/chr/c1/plain.lua", "inst00000/chr/c1/model.flver",
    }
    top = rows["inst00000/chr/c1/inner.bnd"]
    assert top["parent_hash"] is None and top["method"] == "ZIP" and top["fmt"] == "ZIP"
    assert top["src_path"] == "inst00000/chr/c1/outer.chrbnd.gz"
    nested = rows["inst00000/chr/c1/tex.dds"]
    assert nested["src_hash"] == top["dst_hash"] and nested["parent_hash"] == top["src_hash"]
    gz = rows["inst00000/chr/c1/model.flver"]
    assert gz["method"] == "GZ" and gz["size"] is None and gz["original_path"] is None and gz["fmt"] == "FLVER"
    import hashlib

    want = hashlib.sha256((top["src_hash"] + "::" + top["dst_path"]).encode()).hexdigest()
    assert top["dst_hash"] == want
    check = arc.lineage_integrity(edges).collect()[0]
    assert (check["edges"], check["orphans"], check["top_level_sources"]) == (6, 0, 1)
    errors = {r["path"] for r in arc.quarantine(recs, "src_path").collect()}
    assert errors == {"inst00000/map/m1/broken.bnd", "inst00000/map/m1/broken.gz"}


def test_member_path_spark_equals_python(spark):
    listing = spark.createDataFrame([
        ("inst00001/chr/c2/a.bnd.gz", 0, "N:\\PRJ\\game\\root\\Chr\\\\X\\.\\Y.dds"),
        ("inst00001/chr/c2/a.bnd.gz", 1, "N:\\ALT\\build\\Z.hkx"),
        ("inst00001/chr/c2/a.bnd.gz", 2, "Rel\\Ünï.tae"),
        ("top.bnd", 3, "m.lua"),
    ], "container string, id long, path string")
    got = {r["id"]: r["dst_path"] for r in arc.member_path(listing).collect()}
    want = {r["id"]: py_member_path(r["container"], r["path"]) for r in listing.collect()}
    assert got == want
    assert got[0] == "inst00001/chr/x/y.dds" and got[1] == "inst00001/chr/c2/z.hkx" and got[2] == "inst00001/chr/c2/rel/ünï.tae"


def test_container_listing_and_errors(spark):
    # Made-up binder plus a deliberately broken one (a zip signature with nothing after it).
    z = make_zip([("A\\b.txt", b"1234"), ("c.bin", b"")], compress=zipfile.ZIP_STORED)
    recs = arc.container_records(blobs(spark, [("i/x.bnd", z), ("i/y.bnd.gz", gzip.compress(z)), ("i/bad", b"PK\x03\x04")]))
    listing = sorted(tuple(r) for r in arc.container_listing(recs).collect())
    assert listing[0] == ("i/x.bnd", 0, "b.txt", 4, "stored", "0", "A\\b.txt")
    assert len(listing) == 4
    assert [r["path"] for r in arc.quarantine(recs, "container").collect()] == ["i/bad"]


def test_pair_header_data(spark):
    df = blobs(spark, [("i/a.tpfbhd", b""), ("i/a.tpfbdt", b""), ("i/b.tpfbhd", b""), ("i/c.tpfbdt", b""),
                       ("i/B.TPFBHD", b"")])
    got = sorted(tuple(r) for r in arc.pair_header_data(df).collect())
    assert got == [("i/a.tpfbhd", "i/a.tpfbdt"), ("i/b.tpfbhd", None)]


def test_directory_rollup_golden_and_global_rank(spark):
    man = spark.createDataFrame([("/a/x", 1), ("/a/b/y", 1), ("/a/b/z", 1), ("/a/b/z", 1), ("/q", None)],
                                "path string, on_disk_size long")
    listed = arc.list_under_prefix(man, ["a"], "/a/")
    got = {r["next_segment"]: (r["count"], r["file_count"], r["path"]) for r in arc.directory_rollup(listed).collect()}
    assert got == {"x": (1, 1, "/a/x"), "b": (3, 0, "/a/b/z")}
    ranked = arc.list_prefix(man, ["a"], "/a/").orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    assert [r["path"] for r in ranked] == ["/a/b/y", "/a/b/z", "/a/b/z", "/a/x"]


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = arc.global_rank(df, [F.col("k")], partitions=7)
    assert all(r["rank"] == r["k"] + 1 for r in ranked.collect())


def test_param_decoding(spark):
    defs = spark.createDataFrame([
        ("ItemParam", 0, "a", "s16", 2, 0, 0), ("ItemParam", 1, "b", "u32", 4, 100, 0),
        ("ItemParam", 2, "gone", "u8", 1, 0, 100), ("ItemParam", 3, "f", "f32", 4, 0, 0),
        ("ItemParam", 4, "raw", "dummy8", 2, 0, 0), ("ItemParam", 4, "raw", "dummy8", 2, 0, 0),
    ], "definition string, position int, name string, type string, width int, first_version long, removed_version long")
    rec = struct.pack("<hIf", -2, 4000000000, 1.5) + b"\xab\x01"
    records = spark.createDataFrame([
        ("Item_m1", 100, 7, "", rec), ("Item_m1", 100, 8, None, rec + b"extra"), ("Item_m1", 100, 9, "", rec[:5]),
        ("Nothing", 1, 1, "n", b"\x00"), ("ItemParam", 0, 3, "named", rec),
    ], "table_name string, version long, id long, row_name string, data binary")
    names = {r["table_name"]: r["definition"] for r in prm.resolve_schema_name(records, defs).collect()}
    assert names == {"Item_m1": None, "Nothing": None, "ItemParam": "ItemParam"}
    defs2 = defs.union(spark.createDataFrame([("Item", 0, "a", "s16", 2, 0, 0), ("Item", 1, "b", "u32", 4, 100, 0),
                                              ("Item", 3, "f", "f32", 4, 0, 0), ("Item", 4, "raw", "dummy8", 2, 0, 0)],
                                             defs.schema))
    assert {r["table_name"]: r["definition"] for r in prm.resolve_schema_name(records, defs2).collect()}["Item_m1"] == "Item"
    cells = prm.decode_params(records, defs2).collect()
    by = {(r["table_name"], r["id"], r["field"]): (r["int_value"], r["float_value"], r["hex_value"], r["row_name"]) for r in cells}
    assert by[("Item_m1", 7, "a")] == (-2, None, None, None)
    assert by[("Item_m1", 8, "b")] == (4000000000, None, None, None)
    assert by[("Item_m1", 7, "f")] == (None, 1.5, None, None)
    assert by[("Item_m1", 7, "raw")] == (None, None, "AB01", None)
    assert ("Item_m1", 9, "a") not in by
    assert by[("ItemParam", 3, "a")][3] == "named"
    offsets = {r["name"]: r["byte_offset"] for r in prm.schema_at_version(records, defs2).collect()
               if r["table_name"] == "ItemParam"}
    assert offsets == {"a": 0, "b": 2, "f": 6, "raw": 10}


def test_write_param_tables_one_table_per_file(spark, tmp_dir):
    defs = spark.createDataFrame([("Lot", 0, "a", "u8", 1, 0, 0), ("Lot", 1, "b", "s16", 2, 0, 0)],
                                 "definition string, position int, name string, type string, width int, "
                                 "first_version long, removed_version long")
    records = spark.createDataFrame([
        ("Lot_m1", 5, 1, "", bytes([7, 0xFE, 0xFF])), ("Lot_m1", 5, 1, None, bytes([8, 1, 0])),
        ("Lot", 5, 2, "two", bytes([9, 2, 0])),
    ], "table_name string, version long, id long, row_name string, data binary")
    assert prm.write_param_tables(records, defs, tmp_dir).count() == 3
    tables = {name: spark.read.parquet(os.path.join(tmp_dir, name)) for name in ("Lot_m1-5", "Lot-5")}
    assert tables["Lot_m1-5"].columns == ["id", "a", "b"]
    assert sorted((r["id"], r["a"], r["b"]) for r in tables["Lot_m1-5"].collect()) == [(1, 7, -2), (1, 8, 1)]
    assert [tuple(r) for r in tables["Lot-5"].collect()] == [(2, "two", 9, 2)]
    assert spark.read.csv(os.path.join(tmp_dir, "Lot-5.csv"), header=True).collect() == [("2", "two", "9", "2")]


def jobs_of(spark, group, action):
    """Number of Spark jobs that an action runs."""
    spark.sparkContext.setJobGroup(group, group)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_jobs_do_not_grow_with_parameter_files(spark, tmp_dir):
    defs = spark.createDataFrame([("Lot", 0, "id", "u8", 1, 0, 0), ("Lot", 1, "x", "f32", 4, 0, 0), ("Lot", 2, "r", "dummy8", 2, 0, 0)],
                                 "definition string, position int, name string, type string, width int, "
                                 "first_version long, removed_version long")
    names = ["a,b", ' "quoted" ', "", None, "line\nbreak"]
    jobs = []
    for files in (2, 40):
        records = spark.createDataFrame(
            [(f"Lot_{f}", 5, i, name, struct.pack("<Bf", i, i / 2) + b"\xab\xcd") for f in range(files) for i, name in enumerate(names)],
            "table_name string, version long, id long, row_name string, data binary")
        out = os.path.join(tmp_dir, str(files))
        jobs.append(jobs_of(spark, f"files-{files}", lambda: prm.write_param_tables(records, defs, out)))
    assert jobs[1] < jobs[0] + 5  # Spark lists many folders in jobs of its own
    wanted = [(i, name, i, i / 2, "ABCD") for i, name in enumerate(names)]
    shape = "id long, row_name string, id_0 long, x double, r string"
    for f in range(40):
        table = spark.read.parquet(f"{out}/Lot_{f}-5")
        assert table.columns == ["id", "row_name", "id_0", "x", "r"] and sorted(map(tuple, table.collect())) == wanted
    text = spark.read.schema(shape).csv(f"{out}/Lot_7-5.csv", header=True, multiLine=True, escape='"')
    assert sorted(map(tuple, text.collect())) == [(i, name or None, *rest) for i, name, *rest in wanted]
    lines = {r["value"] for r in spark.read.text(f"{out}/Lot_7-5.csv").collect()}
    assert {"id,row_name,id_0,x,r", '0,"a,b",0,0.0,ABCD', '2,"",2,1.0,ABCD', "3,,3,1.5,ABCD"} <= lines


def test_lineage_is_checked_in_one_pass(spark):
    edges = spark.createDataFrame([(None, "a", "b"), (None, "a", "c"), ("a", "b", "d"), ("x", "lost", "e"), ("x", "lost", "f")],
                                  "parent_hash string, src_hash string, dst_hash string")
    assert [tuple(r) for r in arc.lineage_integrity(edges).collect()] == [(5, 3, 2, 1)]
    assert [tuple(r) for r in arc.lineage_integrity(edges.limit(0)).collect()] == [(0, 0, 0, 0)]
    plan = arc.lineage_integrity(arc.lineage_edges(arc.expansion_records(blobs(spark, [("i/a.gz", b"x")]))))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_expanded_leaves_and_folder_listing(spark, tmp_dir):
    from emberlog.sources.files import sink_blobs

    leaves = arc.expanded_leaves(nested_blobs(spark))
    paths = sorted(r["path"] for r in leaves.collect())
    assert paths == ["inst00000/chr/c1/model.flver", "inst00000/chr/c1/plain.lua", "inst00000/chr/c1/sub/x.txt",
                     "inst00000/chr/c1/tex.dds"]
    sink_blobs(leaves.select("path", "content"), tmp_dir).collect()
    listed = sorted(tuple(r) for r in arc.list_folder(spark, tmp_dir).collect())
    assert listed[0] == ("inst00000", "chr/c1/model.flver", "chr", 10)
    assert len(listed) == 4
    table = blobs(spark, [(p, b"x") for p in paths])
    assert sorted((r["install"], r["rel_path"], r["unit"]) for r in arc.scan_file_tree(table).collect()) == [
        t[:3] for t in listed]


def test_resolve_schema_name_override_comes_last(spark):
    defs = spark.createDataFrame([("Alpha", 0), ("Beta", 0)], "definition string, position int")
    records = spark.createDataFrame([("Alpha",), ("Gamma",), ("Beta_x",)], "table_name string")
    got = {r["table_name"]: r["definition"] for r in
           prm.resolve_schema_name(records, defs, overrides={"Gamma": "Alpha", "Beta_x": "Alpha"}).collect()}
    assert got == {"Alpha": "Alpha", "Gamma": "Alpha", "Beta_x": "Beta"}


def test_incremental_expansion_skips_finished_units(spark, tmp_dir):
    df = nested_blobs(spark)
    first_half = df.filter(F.col("path").startswith("inst00000/chr/"))
    full = sorted(map(tuple, arc.lineage_edges(arc.expansion_records(df)).collect()), key=str)
    part = arc.incremental_expansion(first_half, tmp_dir).collect()
    assert len(part) == 6 and all(r["rebuilt"] for r in part)
    for rebuilt in (len(full) - 6, 0):
        again = arc.incremental_expansion(df, tmp_dir).collect()
        assert sorted((tuple(r)[:-1] for r in again), key=str) == full
        assert sum(r["rebuilt"] for r in again) == rebuilt
    errors = spark.read.parquet(os.path.join(tmp_dir, "errors")).collect()
    assert sorted(r["path"] for r in errors) == ["inst00000/map/m1/broken.bnd", "inst00000/map/m1/broken.gz"]


def test_incremental_expansion_of_a_unit_with_a_long_name(spark, tmp_dir):
    df = blobs(spark, [(f"inst00000/map/{'long_' * 60}{n}.gz", gzip.compress(b"text")) for n in (1, 2)])
    full = sorted(map(tuple, arc.lineage_edges(arc.expansion_records(df)).collect()), key=str)
    for rebuilt in (2, 0):
        edges = arc.incremental_expansion(df, tmp_dir).collect()
        assert sorted((tuple(r)[:-1] for r in edges), key=str) == full and len(full) == 2
        assert sum(r["rebuilt"] for r in edges) == rebuilt


def test_byte_ranges_keep_one_pack_file_open(spark, tmp_path):
    packs = {f"pack{n}": bytes(range(n, n + 90)) for n in range(4)}
    marks = str(tmp_path)

    class Fetched(io.BytesIO):
        """A pack file that is fetched when it's opened; its mark lies in the folder for as long as it's held."""

        def __init__(self, name):
            assert not os.listdir(marks), "another file is still open"
            self.mark = os.path.join(marks, name)
            open(self.mark, "x").close()
            super().__init__(packs[name])

        def close(self):
            if not self.closed:
                os.remove(self.mark)
            super().close()

    rows = [(p, f"/{p}/{at}", at, 30) for at in (0, 60, 70, 30) for p in packs]
    manifest = spark.createDataFrame(rows, "pack string, path string, offset long, size long")
    files = spark.createDataFrame([(p, p) for p in packs], "pack string, data_path string")
    got = arc.extract_byte_ranges(manifest, files, partitions=1, open_file=Fetched).collect()
    cut = {(r["pack"], r["offset"]): bytes(r["content"]) for r in got if r["error"] is None}
    assert cut == {(p, at): packs[p][at:at + 30] for p in packs for at in (0, 30, 60)}
    assert sorted(r["path"] for r in got if r["error"] and "past the end" in r["error"]) == [f"/{p}/70" for p in packs]
    assert not os.listdir(marks)
