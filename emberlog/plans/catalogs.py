"""End-to-end plans over a data folder: text tables, name resolution and catalogs.

Each function takes ``(spark, root)`` where ``root`` holds the Parquet tables,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.operators import catalog as cat
from emberlog.operators import resolve as res
from emberlog.operators import text as txt
from emberlog.plans.common import Game
from emberlog.session import work_dir

SEARCH_PATTERN = "Grave|Tunnel"  # default regular expression of the message search
SEARCH_VALUE = "1000"  # default cell text of the parameter search


def message_table(spark: SparkSession, root: str) -> DataFrame:
    """All message files aligned by language into one wide table."""
    return txt.message_table(Game(spark, root).table("message_entries"))


def message_table_from_json(spark: SparkSession, files_root: str) -> DataFrame:
    """The wide text table built from message JSON files under ``files_root/msg/<lang>/``."""
    from emberlog.sources.text_files import scan_message_json

    return txt.message_table(scan_message_json(spark, files_root))


def missing_translations(spark: SparkSession, root: str) -> DataFrame:
    """Message ids that lack non-null text in some of the three languages, per table and part."""
    return txt.missing_translations(Game(spark, root).table("message_entries"))


def search_messages(spark: SparkSession, root: str, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Rows of the wide text table whose text in any language matches a regular expression."""
    return txt.search_messages(message_table(spark, root), pattern)


def scan_name_list(spark: SparkSession, root: str) -> DataFrame:
    """Row-name list lines parsed into (list, line number, id, name); bad lines are left to the rejects
    output.
    """
    return txt.scan_name_list(Game(spark, root).table("name_lines"))[0]


def name_list_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Row-name list lines that do not parse (no space or a bad id)."""
    return txt.scan_name_list(Game(spark, root).table("name_lines"))[1]


def attach_row_names(spark: SparkSession, root: str) -> DataFrame:
    """Site, boss and marker rows with their row name from the matching name list, never multiplying rows."""
    g = Game(spark, root)
    rows = g.table("place_params").filter(F.col("param").isin("BossAreaParam", "SiteParam", "PointParam"))
    return txt.attach_row_names(rows, g.names).select("param", "id", "row_name")


def localize_join(spark: SparkSession, root: str) -> DataFrame:
    """Site rows with their place names in every language and text part (repeats multiply, as the texts
    dictate).
    """
    g = Game(spark, root)
    sites = g.table("place_params").filter(F.col("param") == "SiteParam").select("id", "text_id")
    out = txt.localize_join(sites, txt.message_table(g.table("message_entries")), "PlaceName", "text_id", "name", extra=["dlc"])
    return out.select("id", "text_id", F.col("name_dlc").alias("dlc"), *[f"name_{lang}" for lang in g.langs])


def search_cells(spark: SparkSession, root: str, value: str = SEARCH_VALUE) -> DataFrame:
    """Every cell of the parameter tables whose text equals a value, one hit per matching cell."""
    g = Game(spark, root)
    return txt.search_cells({"place_params": g.table("place_params"), "item_params": g.table("item_params")}, value)


def _boss_labels(g: Game) -> DataFrame:
    names = g.names.filter(F.col("list_name") == "BossAreaParam")
    return res.split_bracket_label(names.withColumn("label", F.col("name")), "name")


def split_bracket_label(spark: SparkSession, root: str) -> DataFrame:
    """Boss row labels '[place] entity' split into a place part and an entity part."""
    g = Game(spark, root)
    return _boss_labels(g).select("list_name", "line_no", "id", "label", "map_name", "npc_name")


def place_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Ordered rewrites of each place name tried when resolving it to a text id."""
    g = Game(spark, root)
    return res.place_candidates(_boss_labels(g).select(F.col("map_name").alias("name"))).select("name", "position", "candidate")


def entity_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Ordered rewrites of each entity name tried when resolving it to a text id."""
    g = Game(spark, root)
    return res.entity_candidates(_boss_labels(g).select(F.col("npc_name").alias("name"))).select("name", "position", "candidate")


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """Text id of each place and entity name: the first candidate found exactly, else after normalisation."""
    g = Game(spark, root)
    labels = _boss_labels(g)
    places = res.resolve_names(
        res.place_candidates(labels.select(F.col("map_name").alias("name"))), res.text_dictionary(g.messages, "PlaceName")
    ).select(F.lit("place").alias("kind"), "name", "text_id")
    entities = res.resolve_names(
        res.entity_candidates(labels.select(F.col("npc_name").alias("name"))), res.text_dictionary(g.messages, "NpcName")
    ).select(F.lit("entity").alias("kind"), "name", "text_id")
    return places.unionByName(entities)


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty boss labels whose place or entity found no text id."""
    g = Game(spark, root)
    return res.unresolved_names(cat.boss_labels(g.table("place_params"), g.names, g.messages))


def grid_key(spark: SparkSession, root: str) -> DataFrame:
    """Map grid key (three numbers padded to two digits, joined by '_') of each site, boss and marker row."""
    from emberlog.functions import grid_key as gk

    g = Game(spark, root)
    rows = g.table("place_params").filter(F.col("param").isin("SiteParam", "BossAreaParam", "PointParam"))
    return rows.select("param", "id", gk(F.col("area_no"), F.col("grid_x_no"), F.col("grid_z_no")).alias("grid_key"))


def site_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint-site catalog: sites with category, site name and area name in three languages."""
    g = Game(spark, root)
    return cat.site_catalog(g.table("place_params"), g.messages, g.langs)


def boss_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Boss catalog: resolved place and entity texts in three languages, English name falling back to
    the label.
    """
    g = Game(spark, root)
    return cat.boss_catalog(g.table("place_params"), g.names, g.messages, g.langs)


def weapon_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Weapon catalog: id, icon, type, names in three languages and the converted icon's relative path."""
    g = Game(spark, root)
    return g.weapon_full.select("id", "icon_id", "type", *[f"name_{lang}" for lang in g.langs], "path")


def goods_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Goods catalog: id, icon, raw type code, names in three languages and the icon's relative path."""
    g = Game(spark, root)
    return g.goods_full.select("id", "icon_id", "type", *[f"name_{lang}" for lang in g.langs], "path")


def area_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Sites and map markers with their sub-area and tab, each named in Chinese, plus the tab's add-on
    flag.
    """
    g = Game(spark, root)
    return cat.area_hierarchy(g.table("place_params"), g.names, txt.message_table(g.table("message_entries")))


def groups_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct sub-areas (null counted as a value) each map grid key spans among markers."""
    return cat.groups_per_key(area_hierarchy(spark, root))


def alias_rows(spark: SparkSession, root: str) -> DataFrame:
    """Boss rows whose defeat flag differs from their id, with the name of the row the flag points to."""
    g = Game(spark, root)
    return cat.alias_rows(g.table("place_params"), g.names)


def join_cardinality_check(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Per catalog, whether the enrichment joins changed its row count (reported, or raised in strict
    mode).
    """
    g = Game(spark, root)
    pp, items = g.table("place_params"), g.table("item_params")
    return cat.join_cardinality_check(
        {
            "site_catalog": (pp.filter(F.col("param") == "SiteParam"), g.site_full),
            "boss_catalog": (pp.filter(F.col("param") == "BossAreaParam"), g.boss_full),
            "weapon_catalog": (items.filter(F.col("param") == "WeaponParam"), g.weapon_full),
            "goods_catalog": (items.filter(F.col("param") == "GoodsParam"), g.goods_full),
        },
        strict,
    )


def _keyed_catalogs(g: Game) -> dict:
    return {
        "site": (g.published("site"), "eventflag_id"),
        "boss": (g.published("boss"), "eventflag_id"),
        "weapon": (g.published("weapon", icons=False), "id"),
        "goods": (g.published("goods", icons=False), "id"),
    }


def key_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per published catalog, data rows against distinct key values."""
    return cat.key_uniqueness_audit(_keyed_catalogs(Game(spark, root)))


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Published catalog rows whose key value occurs more than once."""
    return cat.key_collisions(_keyed_catalogs(Game(spark, root)))


def flag_address(spark: SparkSession, root: str) -> DataFrame:
    """Byte offset and bit mask of every site and boss flag in a save's bitmap, through the block map."""
    g = Game(spark, root)
    out = cat.flag_address(cat.flag_rows(g.table("place_params")), g.table("block_map"))
    return out.select("kind", "id", "eventflag_id", "block", "offset", "bit_mask")


def unmapped_flags(spark: SparkSession, root: str) -> DataFrame:
    """Site and boss flags whose block has no physical mapping (they drop out of flag_address)."""
    g = Game(spark, root)
    return cat.unmapped_flags(cat.flag_rows(g.table("place_params")), g.table("block_map")).select(
        "kind", "id", "eventflag_id", "block"
    )


def decode_enum(spark: SparkSession, root: str) -> DataFrame:
    """Goods type codes replaced by their labels; codes without a label drop out."""
    g = Game(spark, root)
    goods = g.table("item_params").filter(F.col("param") == "GoodsParam").select("id", "type_code")
    return cat.decode_enum(goods, "type_code")


def publish_site_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Published site rows with flag addresses (sites without an area dropped)."""
    return Game(spark, root).published("site")


def publish_boss_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Published boss rows with flag addresses: named bosses, one row per defeat flag (smallest id)."""
    return Game(spark, root).published("boss")


def publish_weapon_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Published weapon rows (placeholder names dropped)."""
    return Game(spark, root).published("weapon")


def publish_goods_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Published goods rows (placeholders dropped, type codes replaced by labels)."""
    return Game(spark, root).published("goods")


def text_maps(spark: SparkSession, root: str) -> DataFrame:
    """Per published catalog, language and text field, the id-to-text map; the last row wins, null text
    is kept.
    """
    g = Game(spark, root)
    out = None
    for c in ("site", "boss", "weapon", "goods"):
        t = g.texts(c)
        out = t if out is None else out.unionByName(t)
    return out


def publish_bundles(spark: SparkSession, root: str, out_dir: str, shards: int = 1) -> dict[str, str]:
    """Write the four catalogs as JSON bundles under ``out_dir``; returns their folders.

    Every language has all of its catalog's text fields, empty ones included.
    """
    import os

    g = Game(spark, root)
    paths = {}
    for c in ("site", "boss", "weapon", "goods"):
        path = os.path.join(out_dir, c)
        fields = ["name", "map_name"] if c in ("site", "boss") else ["name"]
        texts = g.texts(c)
        frame = spark.createDataFrame([(c, lang, field, None, None) for lang in g.langs for field in fields], texts.schema)
        cat.write_bundle(cat.bundle_documents(g.published(c), texts.unionByName(frame), shards), path)
        paths[c] = path
    return paths


def published_bundles(spark: SparkSession, root: str) -> DataFrame:
    """The four catalogs' JSON documents, written to a new work folder and read back, with their row counts."""
    paths = publish_bundles(spark, root, work_dir(spark, "bundles"))
    docs = [spark.read.text(path).select(F.lit(c).alias("catalog"), F.get_json_object("value", "$.count").cast("long").alias("count"),
                                         F.col("value").alias("document")) for c, path in paths.items()]
    return reduce(DataFrame.unionByName, docs)


def lookup_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """All texts, of any message table, behind the text ids that place rows use."""
    g = Game(spark, root)
    ids = g.table("place_params").select(F.col("text_id").alias("id")).dropna().distinct()
    return txt.lookup_message_ids(txt.message_table(g.table("message_entries")), ids)


def lookup_text(spark: SparkSession, root: str) -> DataFrame:
    """Display text of every published weapon and goods id per language, falling back to English, then
    the id.
    """
    g = Game(spark, root)
    from emberlog.operators.catalog import lookup_text as lt

    return lt(
        {c: (g.published(c, icons=False), g.texts(c)) for c in ("weapon", "goods")}, g.langs
    )


# DuckDB statements of what some of these queries return; the tests compare each query with its statement.

GRID_KEY_SQL = """
SELECT param, id,
  CASE WHEN area_no IS NULL OR grid_x_no IS NULL OR grid_z_no IS NULL THEN NULL ELSE
    lpad(area_no::VARCHAR, CAST(greatest(2, length(area_no::VARCHAR)) AS INTEGER), '0') || '_' ||
    lpad(grid_x_no::VARCHAR, CAST(greatest(2, length(grid_x_no::VARCHAR)) AS INTEGER), '0') || '_' ||
    lpad(grid_z_no::VARCHAR, CAST(greatest(2, length(grid_z_no::VARCHAR)) AS INTEGER), '0') END AS grid_key
FROM place_params WHERE param IN ('SiteParam', 'BossAreaParam', 'PointParam')
"""

FLAG_ADDRESS_SQL = """
WITH f AS (
  SELECT CASE WHEN param = 'SiteParam' THEN 'site' ELSE 'boss' END AS kind, id, eventflag_id,
         CAST(floor(eventflag_id / 1000.0) AS BIGINT) AS block
  FROM place_params WHERE param IN ('SiteParam', 'BossAreaParam') AND eventflag_id IS NOT NULL)
SELECT kind, id, eventflag_id, block,
       CAST(to_block * 125 + (eventflag_id - 1000 * block) // 8 AS BIGINT) AS "offset",
       CAST(1 << (7 - (eventflag_id - 1000 * block) % 8) AS SMALLINT) AS bit_mask
FROM f JOIN block_map ON block = from_block
"""

UNMAPPED_FLAGS_SQL = """
WITH f AS (
  SELECT CASE WHEN param = 'SiteParam' THEN 'site' ELSE 'boss' END AS kind, id, eventflag_id,
         CAST(floor(eventflag_id / 1000.0) AS BIGINT) AS block
  FROM place_params WHERE param IN ('SiteParam', 'BossAreaParam') AND eventflag_id IS NOT NULL)
SELECT kind, id, eventflag_id, block FROM f
WHERE block NOT IN (SELECT from_block FROM block_map)
"""

DECODE_ENUM_SQL = """
SELECT id, type_code,
  ['Normal', 'KeyItem', 'Crafting', 'Remembrance', 'None4', 'Sorcery', 'None6', 'Spirit',
   'NamedSpirit', 'Wondrous', 'Tear', 'Container', 'Info', 'None13', 'Reinforcement',
   'GreatRune', 'Incantation', 'SorceryBuff', 'IncantationBuff'][type_code + 1] AS type
FROM item_params WHERE param = 'GoodsParam' AND type_code BETWEEN 0 AND 18
"""

MISSING_TRANSLATIONS_SQL = """
WITH e AS (
  SELECT split_part(path, '/', 2) AS lang,
         regexp_replace(split_part(path, '/', 3), '\\.json$', '') AS stem, id, text FROM message_entries),
p AS (
  SELECT lang, id, text,
         CASE WHEN string_split(stem, '_')[-1] LIKE 'dlc%' THEN string_split(stem, '_')[-1] END AS dlc, stem FROM e),
q AS (
  SELECT lang, id, text, dlc,
         CASE WHEN dlc IS NOT NULL AND suffix(stem, '_' || dlc) THEN left(stem, length(stem) - length(dlc) - 1) ELSE stem END AS tag
  FROM p)
SELECT tag, dlc, id,
  list_sort(list_filter(['engus', 'jpnjp', 'zhocn'],
    lambda x: NOT list_contains(coalesce(list(lang) FILTER (WHERE text IS NOT NULL), []), x))) AS missing
FROM q GROUP BY tag, dlc, id
HAVING len(list_filter(['engus', 'jpnjp', 'zhocn'],
    lambda x: NOT list_contains(coalesce(list(lang) FILTER (WHERE text IS NOT NULL), []), x))) > 0
"""

MESSAGE_TABLE_SQL = """
WITH e AS (
  SELECT split_part(path, '/', 2) AS lang, regexp_replace(split_part(path, '/', 3), '\\.json$', '') AS stem,
         id, text FROM message_entries),
p AS (SELECT *, CASE WHEN string_split(stem, '_')[-1] LIKE 'dlc%' THEN string_split(stem, '_')[-1] END AS dlc FROM e),
q AS (SELECT lang, id, text, dlc,
             CASE WHEN dlc IS NOT NULL AND suffix(stem, '_' || dlc) THEN left(stem, length(stem) - length(dlc) - 1)
                  ELSE stem END AS tag FROM p),
k AS (SELECT DISTINCT tag, dlc, id FROM q)
SELECT k.tag, k.dlc, k.id, z.text AS text_zhocn, j.text AS text_jpnjp, en.text AS text_engus
FROM k
LEFT JOIN q z ON z.lang = 'zhocn' AND z.tag = k.tag AND z.dlc IS NOT DISTINCT FROM k.dlc AND z.id = k.id
LEFT JOIN q j ON j.lang = 'jpnjp' AND j.tag = k.tag AND j.dlc IS NOT DISTINCT FROM k.dlc AND j.id = k.id
LEFT JOIN q en ON en.lang = 'engus' AND en.tag = k.tag AND en.dlc IS NOT DISTINCT FROM k.dlc AND en.id = k.id
"""

SCAN_NAME_LIST_SQL = """
SELECT list_name, line_no, CAST(left(line, strpos(line, ' ') - 1) AS BIGINT) AS id,
       rtrim(substr(line, strpos(line, ' ') + 1), chr(10)) AS name
FROM name_lines
WHERE strpos(line, ' ') > 0 AND regexp_full_match(left(line, strpos(line, ' ') - 1), '-?[0-9]+')
  AND TRY_CAST(left(line, strpos(line, ' ') - 1) AS BIGINT) IS NOT NULL
"""

SPLIT_BRACKET_LABEL_SQL = f"""
WITH n AS ({SCAN_NAME_LIST_SQL})
SELECT list_name, line_no, id, name AS label,
       string_split(regexp_replace(name, '^\\[', ''), '] ')[1] AS map_name,
       string_split(regexp_replace(name, '^\\[', ''), '] ')[2] AS npc_name
FROM n WHERE list_name = 'BossAreaParam'
"""

ATTACH_ROW_NAMES_SQL = f"""
WITH n AS ({SCAN_NAME_LIST_SQL}),
best AS (SELECT list_name, id, arg_min(name, line_no) AS row_name FROM n GROUP BY list_name, id)
SELECT p.param, p.id, b.row_name
FROM place_params p LEFT JOIN best b ON b.list_name = p.param AND b.id = p.id
WHERE p.param IN ('BossAreaParam', 'SiteParam', 'PointParam')
"""

LOCALIZE_JOIN_SQL = f"""
WITH msg AS ({MESSAGE_TABLE_SQL})
SELECT s.id, s.text_id, m.dlc, m.text_zhocn AS name_zhocn, m.text_jpnjp AS name_jpnjp, m.text_engus AS name_engus
FROM place_params s LEFT JOIN msg m ON m.tag = 'PlaceName' AND m.id = s.text_id
WHERE s.param = 'SiteParam'
"""

SITE_CATALOG_SQL = f"""
WITH msg AS ({MESSAGE_TABLE_SQL}),
s AS (SELECT id, sub_category_id AS map_id, eventflag_id, text_id FROM place_params WHERE param = 'SiteParam'),
c AS (SELECT id AS cid, text_id AS map_text_id FROM place_params WHERE param = 'SiteCategoryParam')
SELECT s.id, s.map_id, s.eventflag_id, s.text_id, c.map_text_id,
       n.text_zhocn AS name_zhocn, n.text_jpnjp AS name_jpnjp, n.text_engus AS name_engus,
       m.text_zhocn AS mapname_zhocn, m.text_jpnjp AS mapname_jpnjp, m.text_engus AS mapname_engus
FROM s LEFT JOIN c ON c.cid = s.map_id
LEFT JOIN msg n ON n.tag = 'PlaceName' AND n.id = s.text_id
LEFT JOIN msg m ON m.tag = 'MenuText' AND m.id = c.map_text_id
"""

ASSET_MANIFEST_SQL = """
WITH ids AS (SELECT DISTINCT icon_id, printf('%05d', icon_id) AS n FROM item_params
             WHERE param IN ('WeaponParam', 'GoodsParam') AND icon_id IS NOT NULL),
s AS (
  SELECT icon_id, 'icons/icon_' || n || '.png' AS path,
    CASE WHEN EXISTS (SELECT 1 FROM blobs b WHERE b.path = 'inst00000/assets/icons/icon_' || n || '.png') THEN 'existing'
         WHEN EXISTS (SELECT 1 FROM blobs b WHERE b.path = 'inst00000/menu/hi/00_solo/MENU_Knowledge_' || n || '.dds'
                      AND hex(b.content[1:4]) = '44445320') THEN 'converted' END AS status
  FROM ids)
SELECT * FROM s WHERE status IS NOT NULL
"""

WEAPON_CATALOG_SQL = f"""
WITH msg AS ({MESSAGE_TABLE_SQL}), man AS ({ASSET_MANIFEST_SQL})
SELECT w.id, w.icon_id, w.type_code AS type, m.text_zhocn AS name_zhocn, m.text_jpnjp AS name_jpnjp,
       m.text_engus AS name_engus, a.path
FROM item_params w LEFT JOIN msg m ON m.tag = 'WeaponName' AND m.id = w.id
LEFT JOIN man a ON a.icon_id = w.icon_id
WHERE w.param = 'WeaponParam'
"""

GOODS_CATALOG_SQL = WEAPON_CATALOG_SQL.replace("'WeaponName'", "'GoodsName'").replace("'WeaponParam'", "'GoodsParam'")

PUBLISH_WEAPON_BUNDLE_SQL = f"""
SELECT id, icon_id, type, path FROM ({WEAPON_CATALOG_SQL})
WHERE name_engus IS NOT NULL AND name_engus NOT IN ('DLC dummy', '[ERROR]')
"""

PUBLISH_GOODS_BUNDLE_SQL = f"""
SELECT id, icon_id,
  ['Normal', 'KeyItem', 'Crafting', 'Remembrance', 'None4', 'Sorcery', 'None6', 'Spirit',
   'NamedSpirit', 'Wondrous', 'Tear', 'Container', 'Info', 'None13', 'Reinforcement',
   'GreatRune', 'Incantation', 'SorceryBuff', 'IncantationBuff'][type + 1] AS type, path
FROM ({GOODS_CATALOG_SQL})
WHERE name_engus IS NOT NULL AND name_engus NOT IN ('DLC dummy', '[ERROR]') AND type BETWEEN 0 AND 18
"""

PUBLISH_SITE_BUNDLE_SQL = f"""
WITH c AS ({SITE_CATALOG_SQL}),
f AS (SELECT *, CAST(floor(eventflag_id / 1000.0) AS BIGINT) AS block FROM c)
SELECT id, map_id, eventflag_id, block,
       CAST(to_block * 125 + (eventflag_id - 1000 * block) // 8 AS BIGINT) AS "offset",
       CAST(1 << (7 - (eventflag_id - 1000 * block) % 8) AS SMALLINT) AS bit_mask
FROM f JOIN block_map ON block = from_block
WHERE map_id > 0
"""

ALIAS_ROWS_SQL = f"""
WITH n AS ({SCAN_NAME_LIST_SQL}),
best AS (SELECT list_name, id, arg_min(name, line_no) AS row_name FROM n GROUP BY list_name, id),
b AS (SELECT p.id, p.eventflag_id, best.row_name FROM place_params p
      LEFT JOIN best ON best.list_name = 'BossAreaParam' AND best.id = p.id WHERE p.param = 'BossAreaParam')
SELECT a.id, a.row_name, a.eventflag_id, t.row_name AS row_name_flag
FROM b a LEFT JOIN b t ON t.id = a.eventflag_id
WHERE a.id IS NOT NULL AND a.eventflag_id IS NOT NULL AND a.id <> a.eventflag_id
"""

SEARCH_MESSAGES_SQL = f"""
SELECT * FROM ({MESSAGE_TABLE_SQL})
WHERE regexp_matches(text_zhocn, 'Grave|Tunnel') OR regexp_matches(text_jpnjp, 'Grave|Tunnel')
   OR regexp_matches(text_engus, 'Grave|Tunnel')
"""

AREA_HIERARCHY_SQL = f"""
WITH msg AS ({MESSAGE_TABLE_SQL}), r AS ({ATTACH_ROW_NAMES_SQL}),
n AS ({SCAN_NAME_LIST_SQL}),
best AS (SELECT list_name, id, arg_min(name, line_no) AS row_name FROM n GROUP BY list_name, id),
base AS (
  SELECT CASE WHEN p.param = 'SiteParam' THEN 'site' ELSE 'point' END AS source, p.id, b.row_name,
         CASE WHEN p.param = 'PointParam' THEN p.match_area_id END AS area_id, p.sub_category_id AS area_sub_id,
         CASE WHEN p.area_no IS NULL OR p.grid_x_no IS NULL OR p.grid_z_no IS NULL THEN NULL ELSE
           lpad(p.area_no::VARCHAR, CAST(greatest(2, length(p.area_no::VARCHAR)) AS INTEGER), '0') || '_' ||
           lpad(p.grid_x_no::VARCHAR, CAST(greatest(2, length(p.grid_x_no::VARCHAR)) AS INTEGER), '0') || '_' ||
           lpad(p.grid_z_no::VARCHAR, CAST(greatest(2, length(p.grid_z_no::VARCHAR)) AS INTEGER), '0') END AS map_efid,
         p.text_id
  FROM place_params p LEFT JOIN best b ON b.list_name = p.param AND b.id = p.id
  WHERE p.param IN ('SiteParam', 'PointParam')),
c AS (SELECT id AS cid, text_id AS area_sub_text_id, tab_id AS area_tab_id FROM place_params WHERE param = 'PointCategoryParam'),
t AS (SELECT id AS tid, is_dlc_tab AS dlc, text_id AS area_tab_text_id FROM place_params WHERE param = 'PointTabParam')
SELECT base.source, base.id, base.row_name, base.area_id, base.area_sub_id, base.map_efid, base.text_id,
       pn.text_zhocn AS name_zhocn, c.area_sub_text_id, c.area_tab_id, an.text_zhocn AS area_name_zhocn,
       t.dlc, t.area_tab_text_id, tn.text_zhocn AS tab_name_zhocn
FROM base
LEFT JOIN msg pn ON pn.tag = 'PlaceName' AND pn.id = base.text_id
LEFT JOIN c ON c.cid = base.area_sub_id
LEFT JOIN msg an ON an.tag = 'MenuText' AND an.id = c.area_sub_text_id
LEFT JOIN t ON t.tid = c.area_tab_id
LEFT JOIN msg tn ON tn.tag = 'MenuText' AND tn.id = t.area_tab_text_id
"""

GROUPS_PER_KEY_SQL = f"""
SELECT map_efid, CAST(count(DISTINCT area_sub_id) + max(CASE WHEN area_sub_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS groups
FROM ({AREA_HIERARCHY_SQL}) WHERE source = 'point' GROUP BY map_efid
"""
