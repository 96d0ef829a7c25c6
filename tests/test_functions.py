"""Scalar column functions: goldens and edge rows."""

from pyspark.sql import functions as F

from emberlog.functions import byte_at, floor_div, grid_key, le_uint32, normalize_name, split_packed_id, strip_suffix
from emberlog.functions.formats import sniff_bytes, sniff_column


def one(spark, col, schema="x long", rows=((1,),)):
    return spark.createDataFrame(list(rows), schema).select(col.alias("v")).collect()


def test_grid_key_pads_and_propagates_null(spark):
    df = spark.createDataFrame([(60, 4, 123), (60, None, 1), (5, 5, 5), (-3, 0, 100000)], "a long, b long, c long")
    got = [r[0] for r in df.select(grid_key(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["60_04_123", None, "05_05_05", "-3_00_100000"]


def test_floor_div_rounds_down(spark):
    df = spark.createDataFrame([(-1,), (999,), (1000,), (73999,), (None,)], "x long")
    assert [r[0] for r in df.select(floor_div(F.col("x"), 1000)).collect()] == [-1, 0, 1, 73, None]


def test_byte_at_is_null_past_the_end(spark):
    df = spark.createDataFrame([(bytes([0x00, 0x80]),), (b"",), (None,)], "b binary")
    got = [tuple(r) for r in df.select(byte_at(F.col("b"), F.lit(1)), byte_at(F.col("b"), F.lit(9))).collect()]
    assert got == [(128, None), (None, None), (None, None)]


def test_le_uint32_golden(spark):
    df = spark.createDataFrame([(bytes([0x00, 0x20, 0x2C, 0x3C]),), (bytes([0xFF] * 4),), (b"\x01\x02",)], "b binary")
    assert [r[0] for r in df.select(le_uint32(F.col("b"))).collect()] == [1009524736, 4294967295, None]


def test_split_packed_id_golden(spark):
    df = spark.createDataFrame([(4294967295,), (110000,), (1510003,)], "r long")
    got = [tuple(r[0]) for r in df.select(split_packed_id(F.col("r"))).collect()]
    assert got == [(4294967200, 95), (110000, 0), (1510000, 3)]


def test_normalize_name_golden(spark):
    df = spark.createDataFrame([("Hero's Grave, Upper-East",), ("Gate - old mine",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_name(F.col("s"))).collect()] == [
        "herograveuppereast", "gateoldmine", None]


def test_strip_suffix_only_at_end(spark):
    df = spark.createDataFrame([("Mine Entrance",), ("Entrance Hall",), (" Entrance",)], "s string")
    assert [r[0] for r in df.select(strip_suffix(F.col("s"), " Entrance")).collect()] == ["Mine", "Entrance Hall", ""]


SAMPLES = [
    b"\x1f\x8b\x08rest", b"PK\x03\x04zip", b"DDS \x00", b"\x00BRDxx", b"#BOMtext", b"FEV1....", b"F\x80EVx",
    b"FLVER\x00...", b"\x1bLua", b"x" * 12 + b"ITLIMITER_INFO", b"x" * 44 + b"MTD ", b"\x89PNG\r\n",
    b"x" * 40 + b"SIB ", b"<?xml version", b"plain", b"", b"TPF\x00", b"\xff\xfe\xfd\xfc",
]


def test_sniff_column_agrees_with_sniff_bytes(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "c binary")
    got = [r[0] for r in df.select(sniff_column(F.col("c"))).collect()]
    assert got == [sniff_bytes(s) for s in SAMPLES]
    assert got[:8] == ["GZ", "ZIP", "DDS", "DRB", "TXT", "FEV", "FEV", "FLVER"]
    assert got[-4:] == [None, None, "TPF", None]
