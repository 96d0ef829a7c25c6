"""End-to-end plans over save snapshots: progress, profiles, equipment and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.operators import snapshots as snap
from emberlog.plans.common import Game

STATUS_AS_OF = 1787961600  # default reference time of the file status report (2026-08-29 UTC)


class Saves:
    """The newest loaded snapshot of every save and its slot pairs, built once."""

    def __init__(self, g: Game):
        self.g = g
        self.keys = snap.latest_snapshot_keys(g.table("save_snapshots"))
        self.latest = snap.latest_snapshots(g.table("save_snapshots"))
        self.pairs = snap.zip_slots(self.latest)
        self.details = snap.zip_slots(self.latest, bitmaps=False)

    def counts(self) -> DataFrame:
        return snap.slot_progress(self.pairs, self.g.flag_catalog)


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Newest successfully loaded snapshot of each save (version, poll time, account, array sizes)."""
    return snap.latest_snapshot_summary(Saves(Game(spark, root)).latest)


def zip_slots(spark: SparkSession, root: str) -> DataFrame:
    """Each save's newest snapshot paired slot by slot: active flag, name, level and bitmap length."""
    return snap.zip_slots_view(Saves(Game(spark, root)).pairs)


def flags_set(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, the boss and site ids whose progress bit is set."""
    s = Saves(Game(spark, root))
    return snap.slot_flags_set(s.pairs, s.g.flag_catalog)


def enrich_flag_ids(spark: SparkSession, root: str, lang: str = "engus") -> DataFrame:
    """Per slot, the bosses and sites done, in id order, with their flag, map id and area text."""
    s = Saves(Game(spark, root))
    published, areas = [], []
    for kind, map_id in (("boss", "map_text_id"), ("site", "map_id")):
        published.append(s.g.published(kind).select(F.lit(kind).alias("kind"), "id", F.col("eventflag_id").alias("flag_id"), F.col(map_id).alias("map_id")))
        areas.append(s.g.texts(kind).where((F.col("lang") == lang) & (F.col("field") == "map_name")).select(
            F.lit(kind).alias("kind"), F.col("key").alias("map_id"), F.col("text").alias("area")))
    return snap.enrich_flag_ids(s.pairs, s.g.flag_catalog, published[0].unionByName(published[1]),
                                areas[0].unionByName(areas[1]))


def boss_first_defeats(spark: SparkSession, root: str) -> DataFrame:
    """For each slot and boss, when it was first seen defeated over all save versions, at what level and play time."""
    g = Game(spark, root)
    return snap.boss_first_defeats(g.table("save_snapshots"), g.flag_catalog)


def flag_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, every catalog id with its bit state: true, false, or null past the bitmap's end."""
    s = Saves(Game(spark, root))
    return snap.flag_matrix(s.pairs, s.g.flag_catalog)


def progress_details(spark: SparkSession, root: str, lang: str = "engus") -> DataFrame:
    """Per slot, every published boss and site with its state and display names in one language.

    Names come with the catalog's entries, so the matrix itself isn't joined. A missing name shows
    the id, a missing area name stays null.
    """
    s = Saves(Game(spark, root))
    g = s.g
    keys = (
        g.published("site").select(F.lit("site").alias("kind"), "id", F.col("map_id").alias("map_key"))
        .unionByName(g.published("boss").select(F.lit("boss").alias("kind"), "id", F.col("map_text_id").alias("map_key")))
        .groupBy("kind", "id").agg(F.min("map_key").alias("map_key"))
    )
    texts = None
    for c in ("site", "boss"):
        t = g.texts(c).filter(F.col("lang") == lang)
        texts = t if texts is None else texts.unionByName(t)
    names = texts.filter(F.col("field") == "name").select(F.col("catalog").alias("kind"), F.col("key").alias("id"),
                                                          F.col("text").alias("name"))
    areas = texts.filter(F.col("field") == "map_name").select(F.col("catalog").alias("kind"),
                                                              F.col("key").alias("map_key"), F.col("text").alias("map_name"))
    name = F.coalesce(F.nullif(F.col("name"), F.lit("")), F.col("id").cast("string")).alias("name")
    details = keys.join(names, ["kind", "id"], "left").join(areas, ["kind", "map_key"], "left").select("kind", "id", name, "map_name")
    return snap.flag_matrix(s.pairs, g.flag_catalog, details=details)


def progress_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per slot of every save's newest snapshot: distinct bosses and sites done."""
    return Saves(Game(spark, root)).counts()


def slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per slot: name, level, play time, currency, deaths, last site, map id, attributes and gauges."""
    return snap.slot_profile(Saves(Game(spark, root)).details)


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per save: slot names in order, used slots and the first active slot."""
    return snap.snapshot_summary(Saves(Game(spark, root)).latest)


def selected_slot_info(spark: SparkSession, root: str) -> DataFrame:
    """Headline record of each save's selected (first active) slot, with progress counts."""
    s = Saves(Game(spark, root))
    return snap.selected_slot_info(snap.with_progress(snap.selected_slots(s.pairs), s.g.flag_catalog))


def reconcile_fields(spark: SparkSession, root: str) -> DataFrame:
    """Slots whose profile summary and slot detail disagree on total currency."""
    return snap.reconcile_fields(Saves(Game(spark, root)).details)


def loadout(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, equipment as (id, upgrade level) arrays, spells and the two display rows."""
    return snap.loadout(Saves(Game(spark, root)).details)


def profile_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per slot: default player handle, hours played to one decimal and gauge percentages."""
    return snap.profile_metrics(Saves(Game(spark, root)).details)


def progress_report(spark: SparkSession, root: str) -> DataFrame:
    """Per slot of each save's newest snapshot: character, level, play time, deaths, bosses and sites done."""
    s = Saves(Game(spark, root))
    return snap.progress_report(snap.with_progress(s.pairs, s.g.flag_catalog))


def snapshot_status(spark: SparkSession, root: str, as_of: int = STATUS_AS_OF) -> DataFrame:
    """Per watched save file: last poll, modification second and size, age, and missing, stale or current."""
    g = Game(spark, root)
    snaps = g.table("save_snapshots")
    return snap.snapshot_status(snaps, snap.latest_snapshot_keys(snaps), as_of)


def boss_clear_rates(spark: SparkSession, root: str) -> DataFrame:
    """For each published boss, how many played slots have defeated it, and the share."""
    s = Saves(Game(spark, root))
    return snap.boss_clear_rates(s.pairs, s.g.flag_catalog, s.g.published("boss"))


def equipment_report(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, each displayed weapon and spell with icon, type and display name."""
    from emberlog.operators.catalog import lookup_text

    s = Saves(Game(spark, root))
    g = s.g
    names = lookup_text({c: (g.published(c, icons=False), g.texts(c)) for c in ("weapon", "goods")}, g.langs)
    display = names.filter(F.col("lang") == "engus").select("catalog", "id", "text")
    return snap.equipment_report(snap.loadout(s.details), g.published("weapon", icons=False), g.published("goods", icons=False), display)


# DuckDB statements of what some of these queries return; the tests compare each query with its statement.

LATEST_SNAPSHOTS_SQL = """
SELECT save_id, last_modified, polled_at, account_id, version,
       CAST(len(profiles) AS INTEGER) AS profiles, CAST(len(slots) AS INTEGER) AS slots
FROM (
  SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
  FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL)
WHERE rn = 1
"""

ZIP_SLOTS_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
    FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL) WHERE rn = 1)
SELECT save_id, CAST(i AS INTEGER) AS slot,
       coalesce(active_profiles[i + 1], false) AS active,
       profiles[i + 1].character_name AS character_name,
       profiles[i + 1].level AS level,
       CAST(octet_length(slots[i + 1].event_flags) AS INTEGER) AS bitmap_bytes
FROM l, range(0, least(len(profiles), len(slots))) AS r(i)
"""

SNAPSHOT_SUMMARY_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
    FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL) WHERE rn = 1),
n AS (SELECT *, greatest(least(len(profiles), len(slots)), 0) AS n FROM l)
SELECT save_id, account_id, version,
       [x.character_name FOR x IN list_slice(profiles, 1, n)] AS slot_names,
       CAST(len(list_filter(list_slice(profiles, 1, n), lambda x: x.level > 0)) AS INTEGER) AS slot_count,
       CAST(coalesce(list_position(active_profiles, true) - 1, 0) AS INTEGER) AS active_slot
FROM n
"""

PROFILE_METRICS_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
    FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL) WHERE rn = 1),
p AS (SELECT save_id, CAST(i AS INTEGER) AS slot, account_id, profiles[i + 1] AS pr, slots[i + 1] AS sl
      FROM l, range(0, least(len(profiles), len(slots))) AS r(i))
SELECT save_id, slot,
       pr.character_name || '#' || right(CAST(account_id AS VARCHAR), 4) AS handle,
       CAST((pr.seconds_played + 180) // 360 AS DOUBLE) / 10 AS hours,
       CASE WHEN sl.max_hp = 0 OR sl.max_hp IS NULL THEN NULL ELSE 100.0 * sl.hp / sl.max_hp END AS hp_pct,
       CASE WHEN sl.max_fp = 0 OR sl.max_fp IS NULL THEN NULL ELSE 100.0 * sl.fp / sl.max_fp END AS fp_pct,
       CASE WHEN sl.max_sp = 0 OR sl.max_sp IS NULL THEN NULL ELSE 100.0 * sl.sp / sl.max_sp END AS sp_pct
FROM p
"""

RECONCILE_FIELDS_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
    FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL) WHERE rn = 1),
p AS (SELECT save_id, CAST(i AS INTEGER) AS slot, profiles[i + 1] AS pr, slots[i + 1] AS sl
      FROM l, range(0, least(len(profiles), len(slots))) AS r(i))
SELECT save_id, slot, pr.runes_memory AS profile_runes_memory, sl.runes_memory AS slot_runes_memory
FROM p WHERE pr.runes_memory IS DISTINCT FROM sl.runes_memory
"""

SNAPSHOT_STATUS_SQL = """
WITH lastp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY polled_at DESC, save_id DESC) AS rn FROM save_snapshots)
  WHERE rn = 1),
lat AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
    FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL) WHERE rn = 1)
SELECT p.path, p.save_id, p."exists",
       CASE WHEN NOT p."exists" THEN 0 ELSE p.last_modified END AS last_modified,
       CASE WHEN NOT p."exists" THEN 0 ELSE p.file_size END AS file_size,
       CASE WHEN NOT p."exists" THEN NULL ELSE 1787961600 - p.last_modified END AS age_seconds,
       l.last_modified AS loaded_version,
       CASE WHEN NOT p."exists" THEN 'missing' WHEN l.last_modified >= p.last_modified THEN 'current'
            ELSE 'stale' END AS status
FROM lastp p LEFT JOIN lat l ON l.save_id = p.save_id
"""

SLOT_PROFILE_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
    FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL) WHERE rn = 1),
p AS (SELECT save_id, CAST(i AS INTEGER) AS slot, profiles[i + 1] AS pr, slots[i + 1] AS sl
      FROM l, range(0, least(len(profiles), len(slots))) AS r(i)),
h AS (SELECT *, hex(pr.map_id) AS mh FROM p)
SELECT save_id, slot, pr.character_name AS character_name, pr.level AS level, pr.seconds_played AS seconds_played,
       sl.runes AS runes, pr.runes_memory AS runes_memory, sl.total_deaths_count AS deaths,
       sl.last_rested_grace AS last_grace,
       CASE WHEN octet_length(pr.map_id) = 4 THEN
         ('0x' || substr(mh, 7, 2) || substr(mh, 5, 2) || substr(mh, 3, 2) || substr(mh, 1, 2))::BIGINT END AS map_id,
       [sl.vigor, sl.mind, sl.endurance, sl.strength, sl.dexterity, sl.intelligence, sl.faith, sl.arcane] AS attrs,
       [sl.hp, sl.max_hp, sl.base_max_hp] AS hp, [sl.fp, sl.max_fp, sl.base_max_fp] AS fp,
       [sl.sp, sl.max_sp, sl.base_max_sp] AS sp
FROM h
"""

LOADOUT_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY save_id ORDER BY last_modified DESC NULLS LAST, polled_at ASC) AS rn
    FROM save_snapshots WHERE "exists" AND profiles IS NOT NULL) WHERE rn = 1),
p AS (SELECT save_id, CAST(i AS INTEGER) AS slot, slots[i + 1] AS sl
      FROM l, range(0, least(len(profiles), len(slots))) AS r(i)),
s AS (
  SELECT save_id, slot, sl.spell_ids AS spells,
    [{'id': x - x % 100, 'level': x % 100} FOR x IN [sl.left_hand_armament1, sl.left_hand_armament2, sl.left_hand_armament3]] AS "left",
    [{'id': x - x % 100, 'level': x % 100} FOR x IN [sl.right_hand_armament1, sl.right_hand_armament2, sl.right_hand_armament3]] AS "right",
    [{'id': x - x % 100, 'level': x % 100} FOR x IN [sl.arrows1, sl.arrows2]] AS arrows,
    [{'id': x - x % 100, 'level': x % 100} FOR x IN [sl.bolts1, sl.bolts2]] AS bolts
  FROM p)
SELECT save_id, slot, "left", "right", arrows, bolts, spells,
       list_concat("right", arrows) AS right_row, list_concat("left", bolts) AS left_row
FROM s
"""
