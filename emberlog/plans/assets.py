"""End-to-end plans for icons: manifest, fetch worklist, page URLs and data URIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlog.operators import assets as ast
from emberlog.plans.common import Game


def asset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Icons of the published install: reused ('existing') or convertible ('converted')."""
    return Game(spark, root).manifest


def conversion_failures(spark: SparkSession, root: str) -> DataFrame:
    """Icons of the published install that can be neither reused nor converted, with the reason."""
    g = Game(spark, root)
    return ast.conversion_failures(g.icon_ids, g.table("blobs"), g.install)


def fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Icons still to fetch from the item wiki, one per catalog and icon, with the page URL."""
    g = Game(spark, root)
    return ast.fetch_worklist(g.weapon_full, g.goods_full, g.table("blobs"), g.install)


def extract_image_url(spark: SparkSession, root: str) -> DataFrame:
    """The icon image URL found in each stored item page (null when the tag or an https URL is missing)."""
    return ast.extract_image_url(Game(spark, root).table("fetch_log"))


def icon_download_list(spark: SparkSession, root: str) -> DataFrame:
    """For each requested icon not yet stored, the image URL to download, or why there is none."""
    g = Game(spark, root)
    return ast.icon_download_list(g.table("fetch_log"), g.table("blobs"), g.install)


def asset_data_uri(spark: SparkSession, root: str) -> DataFrame:
    """A base64 PNG data URI for every icon of the published weapons and goods, empty when the file is
    missing.
    """
    g = Game(spark, root)
    ids = g.published("weapon").select("icon_id").unionByName(g.published("goods").select("icon_id"))
    return ast.asset_data_uri(ids, g.table("blobs"), g.install)


# DuckDB statements of what some of these queries return; the tests compare each query with its statement.

EXTRACT_IMAGE_URL_SQL = """
SELECT request_id,
  CASE WHEN strpos(html, '<img alt="' || item_name || '.png"') > 0 THEN
    regexp_extract_all(split_part(substr(html, strpos(html, '<img alt="' || item_name || '.png"')), '/>', 1),
                       'https:[^ "]*')[-1] END AS image_url
FROM fetch_log WHERE html IS NOT NULL
"""
