"""Queries against DuckDB statements of their expected rows, over the same tables."""

import pytest

from emberlog.plans import archives as arc
from emberlog.plans import assets as ast
from emberlog.plans import catalogs as cat
from emberlog.plans import snapshots as snap
from tests.helpers import assert_same, duck

CASES = [
    (cat.grid_key, cat.GRID_KEY_SQL),
    (cat.flag_address, cat.FLAG_ADDRESS_SQL),
    (cat.unmapped_flags, cat.UNMAPPED_FLAGS_SQL),
    (cat.decode_enum, cat.DECODE_ENUM_SQL),
    (cat.missing_translations, cat.MISSING_TRANSLATIONS_SQL),
    (snap.latest_snapshots, snap.LATEST_SNAPSHOTS_SQL),
    (snap.zip_slots, snap.ZIP_SLOTS_SQL),
    (arc.pack_byte_totals, arc.PACK_BYTE_TOTALS_SQL),
    (arc.resolve_name_hash, arc.RESOLVE_NAME_HASH_SQL),
    (arc.pack_manifest, arc.PACK_MANIFEST_SQL),
    (arc.scan_file_tree, arc.SCAN_FILE_TREE_SQL),
    (arc.pair_header_data, arc.PAIR_HEADER_DATA_SQL),
    (cat.message_table, cat.MESSAGE_TABLE_SQL),
    (cat.scan_name_list, cat.SCAN_NAME_LIST_SQL),
    (cat.split_bracket_label, cat.SPLIT_BRACKET_LABEL_SQL),
    (cat.attach_row_names, cat.ATTACH_ROW_NAMES_SQL),
    (cat.localize_join, cat.LOCALIZE_JOIN_SQL),
    (cat.site_catalog, cat.SITE_CATALOG_SQL),
    (ast.asset_manifest, cat.ASSET_MANIFEST_SQL),
    (cat.weapon_catalog, cat.WEAPON_CATALOG_SQL),
    (cat.goods_catalog, cat.GOODS_CATALOG_SQL),
    (cat.publish_weapon_bundle, cat.PUBLISH_WEAPON_BUNDLE_SQL),
    (cat.publish_goods_bundle, cat.PUBLISH_GOODS_BUNDLE_SQL),
    (cat.publish_site_bundle, cat.PUBLISH_SITE_BUNDLE_SQL),
    (cat.alias_rows, cat.ALIAS_ROWS_SQL),
    (cat.search_messages, cat.SEARCH_MESSAGES_SQL),
    (cat.area_hierarchy, cat.AREA_HIERARCHY_SQL),
    (cat.groups_per_key, cat.GROUPS_PER_KEY_SQL),
    (snap.snapshot_summary, snap.SNAPSHOT_SUMMARY_SQL),
    (snap.profile_metrics, snap.PROFILE_METRICS_SQL),
    (snap.reconcile_fields, snap.RECONCILE_FIELDS_SQL),
    (snap.snapshot_status, snap.SNAPSHOT_STATUS_SQL),
    (snap.slot_profile, snap.SLOT_PROFILE_SQL),
    (snap.loadout, snap.LOADOUT_SQL),
    (ast.extract_image_url, ast.EXTRACT_IMAGE_URL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    import os

    root = os.path.join(data_root, folder)
    assert_same(query(spark, root), duck(root), sql)
