"""End-to-end plans over archive indexes and extracted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.operators import archives as arc
from emberlog.plans.common import PUBLISHED_INSTALL, Game

BROWSE_FORMAT = "flver"  # default format of the per-folder count
BROWSE_PREFIX = (["map"], "/map/")  # default directory of the browser: its segments and its text


def pack_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of every pack of every install."""
    g = Game(spark, root)
    return arc.pack_manifest(g.table("pack_index"), g.table("path_hashes"))


def resolve_name_hash(spark: SparkSession, root: str) -> DataFrame:
    """Every archive index entry with its path from the hash dictionary (null for unknown hashes); row
    count equals the index.
    """
    g = Game(spark, root)
    return arc.resolve_name_hash(g.table("pack_index"), g.table("path_hashes")).select(
        "pack", "name_hash", "file_offset", "padded_size", "path"
    )


def pack_byte_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per pack: index entries, entries with an unknown hash, and padded bytes, the size of the
    extraction work.
    """
    g = Game(spark, root)
    return arc.pack_byte_totals(g.table("pack_index"), g.table("path_hashes"))


def scan_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted file as (install, relative path, work unit); units are leading folders, two
    levels deep under map and asset.
    """
    return arc.scan_file_tree(Game(spark, root).table("blobs"))


def sniff_format(spark: SparkSession, root: str) -> DataFrame:
    """Each extracted file's format from its first matching byte signature, its extension label, and
    the effective format.
    """
    return arc.sniff_format(Game(spark, root).table("blobs"))


def pair_header_data(spark: SparkSession, root: str) -> DataFrame:
    """Each split-binder header with its data file ('bhd' to 'bdt' in the last suffix), null when the
    data half is missing.
    """
    return arc.pair_header_data(Game(spark, root).table("blobs"))


def container_listing(spark: SparkSession, root: str) -> DataFrame:
    """Members of every zip binder, plain or inside one gzip wrapper: index, name, size, compression,
    flag bits and stored path.
    """
    return arc.container_listing(arc.container_records(Game(spark, root).table("blobs")))


def container_errors(spark: SparkSession, root: str) -> DataFrame:
    """Containers that could not be read, with the error (the quarantine output)."""
    return arc.quarantine(arc.container_records(Game(spark, root).table("blobs")), "container")


def member_path(spark: SparkSession, root: str) -> DataFrame:
    """Normalised output path of every binder member (known root stripped, else beside its container;
    forward slashes, lower case).
    """
    return arc.member_path(container_listing(spark, root))


def expand_containers(spark: SparkSession, root: str) -> DataFrame:
    """Lineage edges of every container expanded to its leaves, with chained SHA-256 path hashes."""
    return arc.lineage_edges(arc.expansion_records(Game(spark, root).table("blobs")))


def expansion_errors(spark: SparkSession, root: str) -> DataFrame:
    """Blobs whose expansion failed, with the error (the quarantine of the expansion job)."""
    return arc.quarantine(arc.expansion_records(Game(spark, root).table("blobs")), "src_path")


def lineage_integrity(spark: SparkSession, root: str) -> DataFrame:
    """One row checking that the lineage forest links up: edges, nested edges, orphans and top-level
    sources.
    """
    return arc.lineage_integrity(expand_containers(spark, root))


def format_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lineage members counted by effective format (case kept)."""
    return arc.format_histogram(expand_containers(spark, root))


def format_by_folder(spark: SparkSession, root: str, fmt: str = BROWSE_FORMAT) -> DataFrame:
    """For one format (case-insensitive), lineage members counted by the top folder of their source."""
    return arc.format_by_folder(expand_containers(spark, root), fmt)


def _install_manifest(spark: SparkSession, root: str, install: str) -> DataFrame:
    return pack_manifest(spark, root).filter(F.col("pack").startswith(install + "/"))


def list_prefix(spark: SparkSession, root: str, install: str = PUBLISHED_INSTALL,
                prefix: tuple = BROWSE_PREFIX) -> DataFrame:
    """One directory of an install's manifest as the browser shows it: files below the prefix,
    remaining segments and a rank.
    """
    segments, text = prefix
    return arc.list_prefix(_install_manifest(spark, root, install), segments, text)


def directory_rollup(spark: SparkSession, root: str, install: str = PUBLISHED_INSTALL) -> DataFrame:
    """Per child of an install's root directory: rows below it, direct files and the last path."""
    listed = arc.list_under_prefix(_install_manifest(spark, root, install), [], "/")
    return arc.directory_rollup(listed)


# DuckDB statements of what some of these queries return; the tests compare each query with its statement.

PACK_BYTE_TOTALS_SQL = """
SELECT pack, count(*) AS entries,
       CAST(count(*) FILTER (WHERE h.name_hash IS NULL) AS BIGINT) AS unknown_entries,
       CAST(sum(padded_size) AS BIGINT) AS padded_bytes
FROM pack_index p LEFT JOIN path_hashes h ON p.name_hash = h.name_hash
GROUP BY pack
"""

RESOLVE_NAME_HASH_SQL = """
SELECT p.pack, p.name_hash, p.file_offset, p.padded_size, h.path
FROM pack_index p LEFT JOIN path_hashes h ON p.name_hash = h.name_hash
"""

PACK_MANIFEST_SQL = """
SELECT p.pack, h.path, p.padded_size AS size, nullif(p.unpadded_size, 0) AS actual_size,
       CASE WHEN h.path IS NOT NULL THEN p.padded_size END AS on_disk_size,
       p.sha_hash AS checksum, p.name_hash AS path_hash, p.file_offset AS "offset", p.aes_key
FROM pack_index p LEFT JOIN path_hashes h ON p.name_hash = h.name_hash
"""

SCAN_FILE_TREE_SQL = """
WITH b AS (SELECT split_part(path, '/', 1) AS install, substr(path, strpos(path, '/') + 1) AS rel_path FROM blobs),
s AS (SELECT install, rel_path, string_split(rel_path, '/') AS seg FROM b)
SELECT install, rel_path,
  CASE WHEN len(seg) >= 2 AND seg[1] IN ('map', 'asset') THEN seg[1] || '/' || seg[2] ELSE seg[1] END AS unit
FROM s
"""

PAIR_HEADER_DATA_SQL = """
WITH h AS (SELECT path, string_split(path, '/')[-1] AS name FROM blobs),
s AS (SELECT path AS header_path, CASE WHEN strpos(name, '.') > 0 THEN string_split(name, '.')[-1] END AS suf FROM h)
SELECT header_path, b.path AS data_path
FROM s LEFT JOIN blobs b ON b.path = left(header_path, length(header_path) - length(suf)) || replace(suf, 'bhd', 'bdt')
WHERE suf LIKE '%bhd%'
"""
