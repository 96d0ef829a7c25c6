"""End-to-end plans that write files: blobs, message files, catalog CSV and bundles.

Writes happen eagerly inside the plan and their statuses are saved as a table
in the shared work folder, so nothing is written again when the returned
DataFrame is evaluated. Where no output folder is given, a new work folder is used.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.operators import catalog as cat
from emberlog.operators import params as prm
from emberlog.operators import unpack
from emberlog.plans.catalogs import boss_catalog, goods_catalog, site_catalog, weapon_catalog
from emberlog.plans.common import Game
from emberlog.session import cut_lineage, work_dir
from emberlog.sources import files as fs
from emberlog.sources import text_files as tf


def _saved(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    path = work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_blobs(spark: SparkSession, blobs: DataFrame, out_root: str) -> DataFrame:
    """Write blobs under ``out_root`` once and return the saved statuses."""
    return _saved(fs.sink_blobs(blobs, out_root), spark, "blob-status").select("path", "status", "on_disk_size")


def sink_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Write every extracted file under a new folder; report written sizes (or rejections)."""
    out_root = work_dir(spark, "blobs")
    return write_blobs(spark, Game(spark, root).table("blobs"), out_root)


def sink_message_json(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One JSON document per message file; with ``out_root`` also written there."""
    entries = Game(spark, root).table("message_entries")
    docs = tf.message_documents(entries)
    if out_root is not None:
        _saved(fs.sink_blobs(docs.select("path", docs["document"].cast("binary").alias("content")), out_root),
               spark, "message-status")
    return docs


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """The boss catalog as CSV records with every non-numeric value quoted."""
    g = Game(spark, root)
    return tf.csv_records(cat.boss_catalog(g.table("place_params"), g.names, g.messages, g.langs))


def export_catalogs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the site, boss, weapon and goods catalogs as one CSV file each; returns their records."""
    out_dir = out_dir or work_dir(spark, "catalogs")
    records = []
    for name, job in (("site", site_catalog), ("boss", boss_catalog), ("weapon", weapon_catalog), ("goods", goods_catalog)):
        catalog = cut_lineage(job(spark, root))
        tf.write_csv(catalog, os.path.join(out_dir, name), files=1)
        records.append(tf.csv_records(catalog).select(F.lit(name).alias("catalog"), "is_header", "line"))
    return reduce(DataFrame.unionByName, records)


def unpack_archives(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Cut every named archive entry out of its pack's data, write it to its path, and report all entries."""
    g = Game(spark, root)
    return unpack.unpack_archives(g.table("archive_entries"), g.table("archive_data"), g.table("path_hashes"),
                                  out_root or work_dir(spark, "unpacked"))


def unpack_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every plain file inside the extracted containers to its path."""
    return unpack.unpack_files(Game(spark, root).table("blobs"), out_root or work_dir(spark, "files"))


def convert_icons(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Convert the icon textures of all installs to PNG files and log each icon."""
    g = Game(spark, root)
    return unpack.convert_all_icons(g.icon_ids, g.table("blobs"), g.table("icon_textures"), out_root or work_dir(spark, "icons"))


def write_param_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish each binary parameter file as a typed table and as CSV; returns all records with their fields."""
    g = Game(spark, root)
    return prm.write_param_tables(g.table("param_records"), g.table("param_defs"), out_dir or work_dir(spark, "param-tables"))
