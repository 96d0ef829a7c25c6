"""Icon bookkeeping: which icons exist, which to convert or fetch, and data URIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ICON_SOURCE = "menu/hi/00_solo/MENU_Knowledge_{n}.dds"  # texture an icon is converted from
ICON_TARGET = "assets/icons/icon_{n}.png"  # converted icon inside an install
ICON_RELATIVE = "icons/icon_{n}.png"  # icon path as published in catalogs
DDS_MAGIC_HEX = "44445320"  # 'DDS ' file signature
PAGE_BASE_URL = "https://wiki.example.org/game/"  # item pages are this plus the item name
PNG_DATA_PREFIX = "data:image/png;base64,"
SPELL_GOODS_TYPES = (5, 16, 17, 18)  # goods type codes of spells and their buffs


def icon_number(icon_id: Column) -> Column:
    """Icon id zero-padded to five digits."""
    return F.format_string("%05d", icon_id)


def _templated(template: str, n: Column, prefix: str = "") -> Column:
    before, after = template.split("{n}")
    return F.concat(F.lit(prefix + before), n, F.lit(after))


def asset_manifest(icon_ids: DataFrame, blobs: DataFrame, install: str, force: bool = False) -> DataFrame:
    """For each distinct icon id: reuse the converted icon, or convert its texture.

    ``existing`` when the install already holds the converted icon (and
    ``force`` is off); ``converted`` when a source texture with a DDS signature
    exists; otherwise the icon is omitted. Only paths under the install's icon
    folders are read, and only the first four bytes of sources are compared.
    """
    ids = icon_ids.select("icon_id").filter(F.col("icon_id").isNotNull()).distinct()
    n = icon_number(F.col("icon_id"))
    staged = ids.select(
        "icon_id",
        _templated(ICON_TARGET, n, install + "/").alias("__target"),
        _templated(ICON_SOURCE, n, install + "/").alias("__source"),
        _templated(ICON_RELATIVE, n).alias("path"),
    )
    target_dir = install + "/" + ICON_TARGET.rsplit("/", 1)[0] + "/"
    source_dir = install + "/" + ICON_SOURCE.rsplit("/", 1)[0] + "/"
    existing = blobs.filter(F.col("path").startswith(target_dir)).select(F.col("path").alias("__target"), F.lit(True).alias("__has_target"))
    sources = blobs.filter(F.col("path").startswith(source_dir)).select(
        F.col("path").alias("__source"),
        (F.hex(F.substring("content", 1, 4)) == DDS_MAGIC_HEX).alias("__convertible"),
    )
    j = staged.join(existing, "__target", "left").join(sources, "__source", "left")
    has_target = F.coalesce("__has_target", F.lit(False))
    convertible = F.coalesce("__convertible", F.lit(False))
    status = (
        F.when(F.lit(not force) & has_target, "existing").when(convertible, "converted")
    )
    return j.select("icon_id", "path", status.alias("status")).filter(F.col("status").isNotNull())


def conversion_failures(icon_ids: DataFrame, blobs: DataFrame, install: str, force: bool = False) -> DataFrame:
    """Icons that could be neither reused nor converted, with the reason (the failure log)."""
    ids = icon_ids.select("icon_id").filter(F.col("icon_id").isNotNull()).distinct()
    done = asset_manifest(icon_ids, blobs, install, force).select("icon_id")
    n = icon_number(F.col("icon_id"))
    missing = ids.join(done, "icon_id", "left_anti").select("icon_id", _templated(ICON_SOURCE, n, install + "/").alias("source"))
    present = blobs.select(F.col("path").alias("source"))
    return missing.join(present.withColumn("__p", F.lit(True)), "source", "left").select(
        "icon_id", "source",
        F.when(F.col("__p"), "source is not a DDS texture").otherwise("source texture missing").alias("reason"),
    )


def fetch_worklist(
    weapons: DataFrame,
    goods: DataFrame,
    blobs: DataFrame,
    install: str,
    base_url: str = PAGE_BASE_URL,
    lang: str = "zhocn",
    goods_types: Sequence[int] = SPELL_GOODS_TYPES,
    placeholders: Sequence[str] = ("[ERROR]", "DLC dummy"),
) -> DataFrame:
    """Icons still to fetch, one per catalog and icon, with the page URL.

    Rows need a name in ``lang`` that contains no placeholder (literal text);
    goods must be of a spell type. The first row per icon is the smallest id,
    then the earliest text source. Icons already stored in the install drop.
    """
    name = F.col(f"name_{lang}")

    def prep(df: DataFrame, catalog: str) -> DataFrame:
        ok = name.isNotNull()
        for p in placeholders:
            ok = ok & ~name.contains(p)
        return df.filter(ok).select(
            F.lit(catalog).alias("catalog"), "icon_id", "type", "id", name.alias("name"),
            F.struct(
                F.col("id"), F.col("name_dlc").isNotNull(), F.col("name_dlc"), F.col(f"name_pos_{lang}")
            ).alias("order"),
        )

    rows = prep(weapons, "weapon").unionByName(
        prep(goods.filter(F.col("type").isin(*goods_types)), "goods")
    )
    first = rows.groupBy("catalog", "icon_id").agg(F.min_by("name", "order").alias("name"))
    n = icon_number(F.col("icon_id"))
    stored = blobs.select(F.col("path").alias("__target"))
    staged = first.withColumn("__target", _templated(ICON_TARGET, n, install + "/"))
    todo = staged.join(stored, "__target", "left_anti")
    return todo.select("catalog", "icon_id", "name", F.concat(F.lit(base_url), F.col("name")).alias("url"))


def _image_url() -> Column:
    needle = F.concat(F.lit('<img alt="'), F.col("item_name"), F.lit('.png"'))
    pos = F.call_function("instr", F.col("html"), needle)
    rest = F.substr(F.col("html"), pos)
    tag = F.substring_index(rest, "/>", 1)
    urls = F.regexp_extract_all(tag, F.lit('https:[^ "]*'), 0)
    return F.when(pos > 0, F.try_element_at(urls, F.lit(-1)))


def extract_image_url(pages: DataFrame) -> DataFrame:
    """Image URL of the item's icon tag in each stored page.

    Inside the first ``<img alt="<item>.png"`` tag (up to the next ``/>``), the
    last run starting with ``https:`` of characters other than space and
    double quote; null if there is none.
    """
    return pages.filter(F.col("html").isNotNull()).select("request_id", _image_url().alias("image_url"))


def icon_download_list(requests: DataFrame, blobs: DataFrame, install: str) -> DataFrame:
    """Per requested icon that the install doesn't hold: its requests, the newest status and the image URL to download.

    The URL is that of the newest page that has one, so a later failed request doesn't remove it. ``outcome`` is 'ready',
    'no_image' (the newest page has none) or 'failed'. All are found in one partially aggregated pass.
    """
    time = F.struct("requested_at", "request_id")
    found = requests.select("path", "status", "requested_at", "request_id", F.when(F.col("status") == 200, _image_url()).alias("url"))
    newest = found.groupBy("path").agg(
        F.count("*").alias("requests"), F.max_by("status", time).alias("last_status"),
        F.max_by("url", F.when(F.col("url").isNotNull(), time)).alias("image_url"))
    outcome = F.when(F.col("image_url").isNotNull(), "ready").when(F.col("last_status") == 200, "no_image").otherwise("failed")
    return newest.join(blobs.select(F.col("path").alias("held")), F.concat(F.lit(install + "/"), F.col("path")) == F.col("held"),
                       "left_anti").withColumn("outcome", outcome)


def asset_data_uri(icon_ids: DataFrame, blobs: DataFrame, install: str) -> DataFrame:
    """A base64 PNG data URI per requested icon id, matched by id; empty when missing."""
    ids = icon_ids.select("icon_id").filter(F.col("icon_id").isNotNull()).distinct()
    n = icon_number(F.col("icon_id"))
    staged = ids.withColumn("__target", _templated(ICON_TARGET, n, install + "/"))
    target_dir = install + "/" + ICON_TARGET.rsplit("/", 1)[0] + "/"
    files = blobs.filter(F.col("path").startswith(target_dir)).select(F.col("path").alias("__target"), "content")
    j = staged.join(files, "__target", "left")
    payload = F.coalesce(F.regexp_replace(F.base64("content"), r"[\r\n]", ""), F.lit(""))
    return j.select("icon_id", F.concat(F.lit(PNG_DATA_PREFIX), payload).alias("uri"))


CONVERT_SCHEMA = "icon_id bigint, path string, status string, error string"


def convert_icons(manifest: DataFrame, blobs: DataFrame, install: str, out_root: str) -> DataFrame:
    """Convert the manifest's 'converted' icons from their textures and write them under ``out_root``.

    Each source texture is decoded and encoded as PNG in an Arrow-batched
    task, then written through a temporary name and a rename (existing
    files are kept). Returns one row per icon: status 'written', 'skipped'
    or 'failed' with the error, which is the conversion log.
    """
    from emberlog.sources.arrow_rows import arrow_schema, to_batch

    n = icon_number(F.col("icon_id"))
    todo = manifest.filter(F.col("status") == "converted").withColumn("__source", _templated(ICON_SOURCE, n, install + "/"))
    sources = blobs.select(F.col("path").alias("__source"), "content")
    work = todo.join(sources, "__source").select("icon_id", "path", "content")
    schema = arrow_schema(CONVERT_SCHEMA)

    from emberlog.sources.files import FileSink
    from emberlog.sources.images import dds_to_png

    sink = FileSink(out_root)

    def convert(batches):
        for batch in batches:
            out = []
            cols = [batch.column(c).to_pylist() for c in ("icon_id", "path", "content")]
            for icon_id, path, content in zip(*cols):
                try:
                    status, _, error = sink.write(path, dds_to_png(content))
                except Exception as e:
                    status, error = "failed", f"{type(e).__name__}: {e}"
                out.append(dict(icon_id=icon_id, path=path, status=status, error=error))
            if out:
                yield to_batch(out, schema)

    return work.mapInArrow(convert, CONVERT_SCHEMA)
