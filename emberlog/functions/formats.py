"""File format signatures, as Spark columns and as a per-payload helper.

The rules are tested in order and the first that holds labels the payload.
The same table drives both forms, so a format sniffed in Spark and one
sniffed inside a decoding task always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_GZIP = b"\x1f\x8b"
MAGIC_ZIP = b"PK\x03\x04"

# Four-byte tags at offset 0 and their labels: the tag upper-cased without
# spaces and NULs, except the two tags whose label is spelled differently.
FOUR_BYTE_TAGS = {
    "AISD": "AISD", "BDF3": "BDF3", "BDF4": "BDF4", "BHF3": "BHF3", "BHF4": "BHF4",
    "BND3": "BND3", "BND4": "BND4", "DDS ": "DDS", "DLSE": "DLSE", "\x00BRD": "DRB",
    "DRB\x00": "DRB", "EDF\x00": "EDF", "ELD\x00": "ELD", "ENFL": "ENFL", "FSSL": "FSSL",
    "EVD\x00": "EVD", "DFPN": "DFPN", "TAE ": "TAE", "TPF\x00": "TPF", "#BOM": "TXT",
}
THREE_BYTE_TAGS = ("FEV", "FSB", "GFX")  # labels taken from the first three characters
# (offset, bytes, label) signatures tested after the tags, in order.
OFFSET_SIGNATURES = (
    (0, b"FLVER\x00", "FLVER"),
    (1, b"Lua", "LUA"),
    (12, b"ITLIMITER_INFO", "ITL"),
    (44, b"MTD ", "MTD"),
    (1, b"PNG", "PNG"),
    (40, b"SIB ", "SIB"),
    (0, b"<?xml", "XML"),
)
EXTENSION_LABELS = {"ENTRYFILELIST": "ENFL"}  # extensions whose label differs from the upper-cased text


def sniff_bytes(data: bytes | None) -> str | None:
    """Label of a payload by its first matching signature, else None."""
    if not data:
        return None
    if data[:2] == MAGIC_GZIP:
        return "GZ"
    if data[:4] == MAGIC_ZIP:
        return "ZIP"
    head = "".join(chr(b) for b in data[:4] if b <= 0x7F)
    if head in FOUR_BYTE_TAGS:
        return FOUR_BYTE_TAGS[head]
    if head[:3] in THREE_BYTE_TAGS:
        return head[:3]
    for offset, magic, label in OFFSET_SIGNATURES:
        if data[offset: offset + len(magic)] == magic:
            return label
    return None


def _hex_at(content: Column, offset: int, n: int) -> Column:
    return F.hex(F.substring(content, offset + 1, n))


def sniff_column(content: Column) -> Column:
    """Spark form of :func:`sniff_bytes` (null for empty or unknown payloads)."""
    ascii_bytes = []
    for i in range(1, 5):
        b = F.conv(F.hex(F.substring(content, i, 1)), 16, 10).cast("int")
        ascii_bytes.append(F.when(b <= 127, F.call_function("char", b)))
    head = F.concat_ws("", *ascii_bytes)
    tag_map = F.create_map(*[x for k, v in FOUR_BYTE_TAGS.items() for x in (F.lit(k), F.lit(v))])
    expr = F.when(_hex_at(content, 0, 2) == MAGIC_GZIP.hex().upper(), F.lit("GZ")).when(
        _hex_at(content, 0, 4) == MAGIC_ZIP.hex().upper(), F.lit("ZIP")
    ).when(
        F.try_element_at(tag_map, head).isNotNull(), F.try_element_at(tag_map, head)
    ).when(
        F.substring(head, 1, 3).isin(*THREE_BYTE_TAGS), F.substring(head, 1, 3)
    )
    for offset, magic, label in OFFSET_SIGNATURES:
        expr = expr.when(_hex_at(content, offset, len(magic)) == magic.hex().upper(), F.lit(label))
    return F.when(F.octet_length(content) > 0, expr)


def extension_label(path: Column) -> Column:
    """Upper-cased text after the last '.' of the file name ('' if none), with label overrides."""
    name = F.substring_index(path, "/", -1)
    ext = F.upper(F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit("")))
    for k, v in EXTENSION_LABELS.items():
        ext = F.when(ext == k, F.lit(v)).otherwise(ext)
    return ext
