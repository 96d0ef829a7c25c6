"""Scalar column functions built only from Spark built-ins (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounding toward negative infinity (``div`` truncates)."""
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n)).cast("long")


def _pad2(c: Column) -> Column:
    s = c.cast("string")
    return F.lpad(s, F.greatest(F.lit(2), F.length(s)), "0")


def grid_key(a: Column, b: Column, c: Column) -> Column:
    """Three numbers as text, each left-padded to two digits, joined by ``_``.

    Longer numbers are kept whole; a null part makes the key null.
    """
    return F.concat(_pad2(a), F.lit("_"), _pad2(b), F.lit("_"), _pad2(c))


def normalize_name(c: Column) -> Column:
    """Loose spelling of a name: drop "'s ", hyphens, commas, spaces; lower-case."""
    out = F.replace(c, F.lit("'s "), F.lit(""))
    out = F.replace(out, F.lit("-"), F.lit(""))
    out = F.replace(out, F.lit(","), F.lit(""))
    out = F.replace(out, F.lit(" "), F.lit(""))
    return F.lower(out)


def strip_suffix(c: Column, suffix: str) -> Column:
    """``c`` without ``suffix`` when it ends with it, else ``c``."""
    return F.when(
        c.endswith(suffix),
        F.substring(c, F.lit(1), F.length(c) - F.lit(len(suffix))),
    ).otherwise(c)


def byte_at(binary: Column, offset: Column) -> Column:
    """Unsigned value of the byte at 0-based ``offset``; null past the end."""
    one = F.substring(binary, offset + F.lit(1), F.lit(1))
    value = F.conv(F.hex(one), 16, 10).cast("int")  # slow, and most bytes of a bitmap are zero
    return F.when(one == F.lit(b"\x00"), F.lit(0)).when(F.octet_length(one) == 1, value)


def le_uint32(binary: Column) -> Column:
    """Four bytes read as an unsigned little-endian 32-bit number; null unless 4 bytes."""
    h = F.hex(binary)
    swapped = F.concat(
        F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2)
    )
    return F.when(F.octet_length(binary) == 4, F.conv(swapped, 16, 10).cast("long"))


def split_packed_id(raw: Column) -> Column:
    """Equipment value ``id + level`` as ``struct(id, level)``, level = raw mod 100."""
    level = F.pmod(raw, F.lit(100))
    return F.struct((raw - level).alias("id"), level.alias("level"))


def path_extension(path: Column) -> Column:
    """Text after the last '.' of the file name; '' when there is none."""
    name = F.substring_index(path, "/", -1)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))
