"""Catalog building, flag addressing, publishing and audits.

Catalogs join decoded parameter rows to their texts in every language. All
enrichment joins are left joins that keep every row (repeats multiply, as the
source data dictates); audits report row-count changes and key collisions as
frames instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog import LANGS
from emberlog.functions import floor_div, grid_key
from emberlog.operators.resolve import (
    entity_candidates,
    place_candidates,
    resolve_names,
    split_bracket_label,
    text_dictionary,
)
from emberlog.operators.text import attach_row_names, localize_join

FLAGS_PER_BLOCK = 1000  # event flags per logical block
BYTES_PER_BLOCK = 125  # bytes of one physical block of the flag bitmap

GOODS_TYPE_LABELS = (
    # Labels of goods type codes 0 to 18, in code order.
    "Normal", "KeyItem", "Crafting", "Remembrance", "None4", "Sorcery", "None6", "Spirit",
    "NamedSpirit", "Wondrous", "Tear", "Container", "Info", "None13", "Reinforcement",
    "GreatRune", "Incantation", "SorceryBuff", "IncantationBuff",
)
ITEM_PLACEHOLDERS = ("DLC dummy", "[ERROR]")  # English names of unused item rows


def params_of(place_params: DataFrame, param: str) -> DataFrame:
    """Rows of one parameter table."""
    return place_params.filter(F.col("param") == param)


def _text_cols(prefix: str, langs: Sequence[str]) -> list[str]:
    return [f"{prefix}_{lang}" for lang in langs]



def _localize(rows: DataFrame, table: DataFrame, tag: str, key: str, prefix: str, langs: Sequence[str]) -> DataFrame:
    """Left-join texts and keep the source part and file position of each text."""
    return localize_join(
        rows, table, tag, key, prefix, langs, extra=["dlc"] + [f"pos_{lang}" for lang in langs]
    )


# ---------------------------------------------------------------- flags


def flag_address(
    rows: DataFrame,
    block_map: DataFrame,
    flag_col: str = "eventflag_id",
    flags_per_block: int = FLAGS_PER_BLOCK,
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Add ``block``, ``offset`` and ``bit_mask`` of each flag; unmapped blocks drop out.

    block = floor(flag / 1000), idx = flag - 1000 * block; the mapped physical
    block gives offset = to_block * 125 + idx div 8 and mask = 2^(7 - idx mod 8),
    most significant bit first.
    """
    flag = F.col(flag_col)
    staged = rows.withColumn("block", floor_div(flag, flags_per_block))
    idx = flag - F.col("block") * F.lit(flags_per_block)
    bm = block_map.select(F.col("from_block").alias("__from"), F.col("to_block").alias("__to"))
    joined = staged.join(bm, staged["block"] == bm["__from"], "inner")
    return joined.withColumn(
        "offset", F.col("__to") * F.lit(bytes_per_block) + F.floor(idx / F.lit(8)).cast("long")
    ).withColumn(
        "bit_mask", F.call_function("shiftleft", F.lit(1), (F.lit(7) - F.pmod(idx, F.lit(8))).cast("int")).cast("smallint")
    ).drop("__from", "__to")


def unmapped_flags(
    rows: DataFrame, block_map: DataFrame, flag_col: str = "eventflag_id", flags_per_block: int = FLAGS_PER_BLOCK
) -> DataFrame:
    """Rows whose flag block has no physical mapping (they vanish from ``flag_address``)."""
    staged = rows.withColumn("block", floor_div(F.col(flag_col), flags_per_block))
    bm = block_map.select(F.col("from_block").alias("block"))
    return staged.join(bm, "block", "left_anti")


def flag_rows(place_params: DataFrame) -> DataFrame:
    """Site ('site') and boss ('boss') rows with a flag id, repeats kept."""
    kind = F.when(F.col("param") == "SiteParam", "site").when(F.col("param") == "BossAreaParam", "boss")
    return place_params.filter(
        F.col("param").isin("SiteParam", "BossAreaParam") & F.col("eventflag_id").isNotNull()
    ).select(kind.alias("kind"), "id", "eventflag_id")


# ---------------------------------------------------------------- catalogs


def site_catalog_full(place_params: DataFrame, table: DataFrame, langs: Sequence[str] = LANGS) -> DataFrame:
    """Sites with category, site name and area name, plus the texts' sources.

    ``name_dlc``/``name_pos_<lang>`` and ``mapname_dlc``/``mapname_pos_<lang>``
    record where each text came from, for "last row wins" publishing steps.
    """
    sites = params_of(place_params, "SiteParam").select(
        "id", F.col("sub_category_id").alias("map_id"), "eventflag_id", "text_id"
    )
    cats = params_of(place_params, "SiteCategoryParam").select(
        F.col("id").alias("__cat_id"), F.col("text_id").alias("map_text_id")
    )
    rows = sites.join(cats, sites["map_id"] == cats["__cat_id"], "left").drop("__cat_id")
    rows = _localize(rows, table, "PlaceName", "text_id", "name", langs)
    rows = _localize(rows, table, "MenuText", "map_text_id", "mapname", langs)
    return rows


def site_catalog(place_params: DataFrame, table: DataFrame, langs: Sequence[str] = LANGS) -> DataFrame:
    """The site catalog's published columns (see :func:`site_catalog_full`)."""
    full = site_catalog_full(place_params, table, langs)
    return full.select(
        "id", "map_id", "eventflag_id", "text_id", "map_text_id",
        *_text_cols("name", langs), *_text_cols("mapname", langs),
    )


def boss_labels(place_params: DataFrame, names: DataFrame, table: DataFrame, **rules) -> DataFrame:
    """Boss rows with their label split and both parts resolved to text ids."""
    bosses = attach_row_names(params_of(place_params, "BossAreaParam"), names)
    bosses = split_bracket_label(bosses, "row_name")
    place_names = bosses.select(F.col("map_name").alias("name"))
    entity_names = bosses.select(F.col("npc_name").alias("name"))
    place_ids = resolve_names(
        place_candidates(place_names, **rules.get("place", {})), text_dictionary(table, "PlaceName")
    ).select(F.col("name").alias("__pn"), F.col("text_id").alias("map_text_id"))
    entity_ids = resolve_names(
        entity_candidates(entity_names, **rules.get("entity", {})), text_dictionary(table, "NpcName")
    ).select(F.col("name").alias("__en"), F.col("text_id").alias("npc_text_id"))
    out = bosses.join(place_ids, bosses["map_name"] == place_ids["__pn"], "left").drop("__pn")
    return out.join(entity_ids, out["npc_name"] == entity_ids["__en"], "left").drop("__en")


def boss_catalog_full(place_params: DataFrame, names: DataFrame, table: DataFrame, langs: Sequence[str] = LANGS) -> DataFrame:
    """Boss rows with resolved ids, grid key, texts in every language and their sources; English name
    falls back to the entity label.
    """
    rows = boss_labels(place_params, names, table).withColumn(
        "map_efid", grid_key(F.col("area_no"), F.col("grid_x_no"), F.col("grid_z_no"))
    )
    rows = _localize(rows, table, "NpcName", "npc_text_id", "name", langs)
    rows = _localize(rows, table, "PlaceName", "map_text_id", "mapname", langs)
    if "engus" in langs:
        rows = rows.withColumn("name_engus", F.coalesce("name_engus", "npc_name"))
    return rows


BOSS_COLUMNS = ["id", "eventflag_id", "map_efid", "pos_x", "pos_y", "pos_z", "map_text_id", "npc_text_id"]


def boss_catalog(place_params: DataFrame, names: DataFrame, table: DataFrame, langs: Sequence[str] = LANGS) -> DataFrame:
    """The boss catalog's published columns (see :func:`boss_catalog_full`)."""
    full = boss_catalog_full(place_params, names, table, langs)
    return full.select(*BOSS_COLUMNS, *_text_cols("name", langs), *_text_cols("mapname", langs))


def item_catalog_full(
    item_params: DataFrame, table: DataFrame, manifest: DataFrame | None, param: str, tag: str, langs: Sequence[str] = LANGS
) -> DataFrame:
    """Weapons or goods: id, icon, raw type code, names and the icon's relative path (no path without ``manifest``)."""
    items = item_params.filter(F.col("param") == param).select(
        "id", "icon_id", F.col("type_code").alias("type")
    )
    rows = _localize(items, table, tag, "id", "name", langs)
    if manifest is None:
        return rows
    icons = manifest.select(F.col("icon_id").alias("__icon"), "path")
    return rows.join(icons, rows["icon_id"] == icons["__icon"], "left").drop("__icon")


def item_catalog(
    item_params: DataFrame, table: DataFrame, manifest: DataFrame, param: str, tag: str, langs: Sequence[str] = LANGS
) -> DataFrame:
    """The item catalog's published columns (see :func:`item_catalog_full`)."""
    full = item_catalog_full(item_params, table, manifest, param, tag, langs)
    return full.select("id", "icon_id", "type", *_text_cols("name", langs), "path")


def area_hierarchy(place_params: DataFrame, names: DataFrame, table: DataFrame, lang: str = "zhocn") -> DataFrame:
    """Sites and map markers with sub-area and tab, each named in one language."""
    rows = attach_row_names(
        place_params.filter(F.col("param").isin("SiteParam", "PointParam")), names
    ).select(
        F.when(F.col("param") == "SiteParam", "site").otherwise("point").alias("source"),
        "id",
        "row_name",
        F.when(F.col("param") == "PointParam", F.col("match_area_id")).alias("area_id"),
        F.col("sub_category_id").alias("area_sub_id"),
        grid_key(F.col("area_no"), F.col("grid_x_no"), F.col("grid_z_no")).alias("map_efid"),
        "text_id",
    )
    rows = localize_join(rows, table, "PlaceName", "text_id", "name", [lang])
    cats = params_of(place_params, "PointCategoryParam").select(
        F.col("id").alias("__cat"), F.col("text_id").alias("area_sub_text_id"), F.col("tab_id").alias("area_tab_id")
    )
    rows = rows.join(cats, rows["area_sub_id"] == cats["__cat"], "left").drop("__cat")
    rows = localize_join(rows, table, "MenuText", "area_sub_text_id", "area_name", [lang])
    tabs = params_of(place_params, "PointTabParam").select(
        F.col("id").alias("__tab"), F.col("is_dlc_tab").alias("dlc"), F.col("text_id").alias("area_tab_text_id")
    )
    rows = rows.join(tabs, rows["area_tab_id"] == tabs["__tab"], "left").drop("__tab")
    rows = localize_join(rows, table, "MenuText", "area_tab_text_id", "tab_name", [lang])
    return rows.select(
        "source", "id", "row_name", "area_id", "area_sub_id", "map_efid", "text_id", f"name_{lang}",
        "area_sub_text_id", "area_tab_id", f"area_name_{lang}", "dlc", "area_tab_text_id", f"tab_name_{lang}",
    )


def groups_per_key(hierarchy: DataFrame) -> DataFrame:
    """Distinct sub-areas per map grid key among markers; null is one value and one group."""
    points = hierarchy.filter(F.col("source") == "point")
    return points.groupBy("map_efid").agg(
        (F.count_distinct("area_sub_id") + F.max(F.when(F.col("area_sub_id").isNull(), 1).otherwise(0)))
        .cast("long")
        .alias("groups")
    )


def alias_rows(place_params: DataFrame, names: DataFrame) -> DataFrame:
    """Boss rows whose flag differs from their id, with the name of the row the flag points to."""
    bosses = attach_row_names(params_of(place_params, "BossAreaParam"), names).select("id", "row_name", "eventflag_id")
    aliased = bosses.filter(
        F.col("id").isNotNull() & F.col("eventflag_id").isNotNull() & (F.col("id") != F.col("eventflag_id"))
    )
    targets = bosses.select(F.col("id").alias("__tid"), F.col("row_name").alias("row_name_flag"))
    return aliased.join(targets, aliased["eventflag_id"] == targets["__tid"], "left").select(
        "id", "row_name", "eventflag_id", "row_name_flag"
    )


def decode_enum(
    rows: DataFrame, code_col: str, labels: Sequence[str] = GOODS_TYPE_LABELS, out_col: str = "type",
    keep_unknown: bool = False,
) -> DataFrame:
    """Replace a code by the label at that position.

    Codes without a label drop out, or with ``keep_unknown`` keep their code
    as text.
    """
    code = F.col(code_col)
    in_range = code.isNotNull() & (code >= 0) & (code < len(labels))
    label = F.when(in_range, F.get(F.array(*[F.lit(x) for x in labels]), code.cast("int")))
    if keep_unknown:
        return rows.withColumn(out_col, F.coalesce(label, code.cast("string")))
    return rows.withColumn(out_col, label).filter(F.col(out_col).isNotNull())


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in an explicit order (ties broken by the remaining columns).

    ``min_by`` over a struct of the row aggregates partially before the
    shuffle, so a key holding many rows never gathers in one task.
    """
    rest = [c for c in rows.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order])
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*rest), ordering).alias("__r"))
    return picked.select(*keys, "__r.*").select(*rows.columns)


def pack_language_struct(rows: DataFrame, prefixes: Sequence[str], langs: Sequence[str] = LANGS) -> DataFrame:
    """Gather ``<prefix>_<lang>`` columns into one struct column per prefix, keyed by language."""
    out = rows
    for prefix in prefixes:
        cols = [f"{prefix}_{lang}" for lang in langs]
        out = out.withColumn(prefix, F.struct(*[F.col(c).alias(lang) for c, lang in zip(cols, langs)])).drop(*cols)
    return out


def drop_item_placeholders(rows: DataFrame, placeholders: Sequence[str] = ITEM_PLACEHOLDERS) -> DataFrame:
    """Keep items with an English name that is not a placeholder (exact comparison)."""
    return rows.filter(F.col("name_engus").isNotNull() & ~F.col("name_engus").isin(*placeholders))


# ---------------------------------------------------------------- publishing


def publish_site(site_full: DataFrame, block_map: DataFrame) -> DataFrame:
    """Site rows kept for publishing (with flag address, ``map_id > 0``); texts still attached."""
    return flag_address(site_full, block_map).filter(F.col("map_id") > 0)


SITE_DATA = ["id", "map_id", "eventflag_id", "block", "offset", "bit_mask"]
BOSS_DATA = ["id", "map_text_id", "eventflag_id", "block", "offset", "bit_mask"]
WEAPON_DATA = ["id", "icon_id", "type", "path"]
GOODS_DATA = ["id", "icon_id", "type", "path"]


def _part_order(dlc: Column) -> Column:
    return F.struct(dlc.isNotNull().alias("is_dlc"), dlc.alias("dlc"))


def publish_boss(boss_full: DataFrame, block_map: DataFrame, langs: Sequence[str] = LANGS) -> DataFrame:
    """Named bosses with flag address, one row per flag: the smallest id.

    Rows with the same flag and id carry equal data; among them the row whose
    texts come first (base part, then file position) is kept. ``min_by`` is a
    partial aggregation, so a flag with many rows never gathers in one task.
    """
    rows = flag_address(boss_full, block_map).filter(F.col("name_engus").isNotNull())
    order = F.struct(
        F.col("id"),
        _part_order(F.col("name_dlc")),
        *[F.col(f"name_pos_{lang}") for lang in langs],
        _part_order(F.col("mapname_dlc")),
        *[F.col(f"mapname_pos_{lang}") for lang in langs],
    )
    cols = [c for c in rows.columns if c != "eventflag_id"]
    picked = rows.groupBy("eventflag_id").agg(F.min_by(F.struct(*cols), order).alias("r"))
    return picked.select("eventflag_id", "r.*").select(*rows.columns)


def publish_items(item_full: DataFrame) -> DataFrame:
    """Item rows kept for publishing (placeholders dropped), texts still attached."""
    return drop_item_placeholders(item_full)


def publish_goods(goods_full: DataFrame, labels: Sequence[str] = GOODS_TYPE_LABELS) -> DataFrame:
    """Goods rows kept for publishing: placeholders dropped, type codes replaced by labels."""
    rows = drop_item_placeholders(goods_full).withColumnRenamed("type", "type_code")
    return decode_enum(rows, "type_code", labels, "type").drop("type_code")


def text_maps(
    kept: DataFrame, catalog: str, fields: Mapping[str, str], langs: Sequence[str] = LANGS
) -> DataFrame:
    """Per (catalog, lang, field, key) the text of the key's last row.

    ``fields`` maps a field ('name', 'map_name') to its key column. Rows are
    ordered by id, then the text's source part (base first), then its file
    position; the last row wins and a null text is kept. Null keys are omitted.
    One shuffle, with partial aggregation of ``max_by``.
    """
    prefix_of = {"name": "name", "map_name": "mapname"}
    entries = []
    for field, key_col in fields.items():
        prefix = prefix_of.get(field, field)
        for lang in langs:
            entries.append(
                F.struct(
                    F.lit(lang).alias("lang"),
                    F.lit(field).alias("field"),
                    F.col(key_col).cast("long").alias("key"),
                    F.col(f"{prefix}_{lang}").alias("text"),
                    F.struct(
                        F.col("id").alias("id"),
                        _part_order(F.col(f"{prefix}_dlc")).alias("part"),
                        F.col(f"{prefix}_pos_{lang}").alias("pos"),
                    ).alias("order"),
                )
            )
    exploded = kept.select(F.explode(F.array(*entries)).alias("e")).select("e.*").filter(F.col("key").isNotNull())
    return exploded.groupBy("lang", "field", "key").agg(F.max_by("text", "order").alias("text")).select(
        F.lit(catalog).alias("catalog"), "lang", "field", "key", "text"
    )


def bundle_documents(data: DataFrame, texts: DataFrame, shards: int = 1) -> DataFrame:
    """Compact JSON bundle documents ``{count, data, text}``, one per shard.

    ``text`` is ``{lang: {field: {key: text}}}`` with string keys; null texts
    stay null and non-ASCII text is written as is. Rows and text entries are
    spread over ``shards`` documents by hashing their id or key, so no document
    has to hold a whole large catalog; a reader unions the shards. By default
    a catalog is a single document. A text row with a null key gives an empty
    field where there are no other rows.
    """
    data_sh = data.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    data_docs = data_sh.groupBy("shard").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list(F.struct(*data.columns))).alias("data"),
    )
    t = texts.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    by_field = t.groupBy("shard", "lang", "field").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.when(F.col("key").isNotNull(), F.struct(F.col("key").cast("string"), F.col("text")))))
        ).alias("m")
    )
    by_lang = by_field.groupBy("shard", "lang").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "m"))).alias("fields")
    )
    text_docs = by_lang.groupBy("shard").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "fields"))).alias("text")
    )
    docs = data_docs.join(text_docs, "shard", "full").select(
        "shard",
        F.to_json(
            F.struct(
                F.coalesce(F.col("count"), F.lit(0)).alias("count"),
                F.coalesce(F.col("data"), F.array()).alias("data"),
                F.coalesce(F.col("text"), F.create_map()).alias("text"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("document"),
    )
    return docs


def write_bundle(docs: DataFrame, path: str) -> None:
    """Write bundle documents as JSON text, one compact document per line."""
    docs.select("document").write.mode("overwrite").text(path)


# ---------------------------------------------------------------- audits


def join_cardinality_check(pairs: Mapping[str, tuple[DataFrame, DataFrame]], strict: bool = False) -> DataFrame:
    """One row per catalog comparing input and output row counts.

    With ``strict`` the query fails (``assert_true``) when a count changed;
    otherwise a false ``ok`` is reported.
    """
    tagged = None
    for name, (inp, out) in pairs.items():
        part = inp.select(F.lit(name).alias("catalog"), F.lit(True).alias("is_input")).unionByName(
            out.select(F.lit(name).alias("catalog"), F.lit(False).alias("is_input"))
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    res = tagged.groupBy("catalog").agg(
        F.count_if(F.col("is_input")).cast("long").alias("input_rows"),
        F.count_if(~F.col("is_input")).cast("long").alias("output_rows"),
    )
    ok = F.col("input_rows") == F.col("output_rows")
    if strict:
        ok = F.assert_true(ok, "a join changed a catalog's row count").isNull()
    return res.withColumn("ok", ok)


def key_uniqueness_audit(catalogs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows against distinct key values for each catalog's published data rows."""
    frames = []
    for name, (df, key) in catalogs.items():
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_keys")
            ).select(F.lit(name).alias("catalog"), "rows", "distinct_keys")
        )
    res = frames[0]
    for f in frames[1:]:
        res = res.unionByName(f)
    return res.withColumn("ok", F.col("rows") == F.col("distinct_keys"))


def key_collisions(catalogs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Data rows whose key value occurs more than once in their catalog."""
    frames = []
    for name, (df, key) in catalogs.items():
        rows = df.select(F.col(key).cast("long").alias("key_value"), F.col("id").cast("long").alias("id"))
        counts = rows.groupBy("key_value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        frames.append(
            rows.join(counts, "key_value").select(F.lit(name).alias("catalog"), "key_value", "n", "id")
        )
    res = frames[0]
    for f in frames[1:]:
        res = res.unionByName(f)
    return res


EMPTY_WEAPON_IDS = (110000, 4294967200)  # weapon ids that stand for an empty hand


def lookup_text(
    catalogs: Mapping[str, tuple[DataFrame, DataFrame]],
    langs: Sequence[str] = LANGS,
    fallback: str = "engus",
    blank_ids: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Display text per (catalog, id, lang): the locale, else the fallback, else the id.

    ``catalogs`` maps a catalog to ``(data rows, text_maps rows)``. Null and
    empty texts fall through. Ids listed in ``blank_ids`` (by default the
    empty-hand weapon ids) display as ''.
    """
    if blank_ids is None:
        blank_ids = {"weapon": EMPTY_WEAPON_IDS}
    out = None
    for name, (data, texts) in catalogs.items():
        ids = data.select(F.col("id").cast("long").alias("id")).distinct()
        names = texts.filter(F.col("field") == "name").groupBy(F.col("key").alias("id")).agg(
            *[F.max(F.when(F.col("lang") == lang, F.col("text"))).alias(f"t_{lang}") for lang in {*langs, fallback}]
        )
        j = ids.join(names, "id", "left")
        entries = F.array(*[F.struct(F.lit(lang).alias("lang"), F.col(f"t_{lang}").alias("t")) for lang in langs])
        rows = j.select("id", F.col(f"t_{fallback}").alias("fb"), F.explode(entries).alias("e"))
        text = F.coalesce(F.nullif(F.col("e.t"), F.lit("")), F.nullif(F.col("fb"), F.lit("")), F.col("id").cast("string"))
        blanks = blank_ids.get(name, ())
        if blanks:
            text = F.when(F.col("id").isin(*blanks), F.lit("")).otherwise(text)
        part = rows.select(F.lit(name).alias("catalog"), "id", F.col("e.lang").alias("lang"), text.alias("text"))
        out = part if out is None else out.unionByName(part)
    return out
