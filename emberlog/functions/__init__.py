"""Column expressions shared by the operators. All are Spark built-ins."""

from emberlog.functions.columns import (
    byte_at,
    floor_div,
    grid_key,
    le_uint32,
    normalize_name,
    path_extension,
    split_packed_id,
    strip_suffix,
)

__all__ = [
    "byte_at",
    "floor_div",
    "grid_key",
    "le_uint32",
    "normalize_name",
    "path_extension",
    "split_packed_id",
    "strip_suffix",
]
