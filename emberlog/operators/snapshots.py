"""Progress and equipment analytics over decoded save snapshots.

A snapshot row holds one save file as polled: parallel arrays of profiles,
active flags and slot data, where each slot carries a flag bitmap (125 bytes
per 1,000 flags, most significant bit first). Bitmaps can exceed a megabyte,
so every bit test runs inside its own row against a small, size-checked
array of catalog addresses; bitmaps are never exploded, joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.functions import byte_at, le_uint32, split_packed_id
from emberlog.session import cut_lineage

MAX_INLINE_ADDRESSES = 2_000_000  # catalog entries inlined into every task at most
CHUNK_BYTES = 4096  # bitmap slice per row when the catalog is too large to inline
CHUNK_SALT = 64  # spreads one bitmap slice key over this many tasks
EMPTY_WEAPONS = (110000, 4294967200)  # weapon ids of an empty hand
EMPTY_SPELL = 4294967295  # spell id of an empty spell slot


MAX_BROADCAST_SAVES = 5_000_000  # winner keys shipped to every task at most (about 16 bytes each)
MAX_LISTED_FILES = 10_000  # files to open that are named in a filter; with more, all are opened
_TIME_SLOTS = 10**17  # order key = version * 10^17 + (10^17 - 1 - poll micros): one decimal, hash-aggregatable


def _poll_micros(polled_at: Column) -> Column:
    """Microseconds since the epoch of a wall-clock (``timestamp_ntz``) poll time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, polled_at)


def _order_key(snapshots: DataFrame) -> Column:
    """One decimal that orders polls by version (greatest first, unknown last), then earliest poll."""
    ts = F.col("polled_at")
    if dict(snapshots.dtypes).get("polled_at") == "timestamp":
        micros = F.unix_micros(ts)
    else:
        micros = _poll_micros(ts)
    late = (F.lit(_TIME_SLOTS - 1) - micros).cast("decimal(38,0)")
    known = F.col("last_modified").cast("decimal(38,0)") * F.lit(_TIME_SLOTS).cast("decimal(38,0)") + late
    return F.coalesce(known, late - F.lit(_TIME_SLOTS).cast("decimal(38,0)"))


def _with_row_id(snapshots: DataFrame) -> DataFrame | None:
    """Adds ``__file`` and ``__row``, hashes of the file and of the row's place in it; None if not a file scan."""
    try:
        if not snapshots.inputFiles():
            return None
        return snapshots.withColumn("__file", F.xxhash64("_metadata.file_path")).withColumn(
            "__row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except Exception:
        return None


def latest_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Per save, the key ``(save_id, last_modified, polled_at)`` of its newest loaded poll.

    Only light columns are read and ``min_by`` aggregates partially before the
    shuffle, so a save with a large share of the polls costs one row per task.
    Ties on ``last_modified`` go to the earliest ``polled_at``; a poll with an
    unknown version wins only when its save has no other.
    """
    loaded = snapshots.filter(F.col("exists") & F.col("profiles").isNotNull())
    best = loaded.groupBy("save_id").agg(
        F.min_by(
            F.struct("last_modified", "polled_at"),
            F.struct(F.col("last_modified").isNull(), -F.col("last_modified"), F.col("polled_at")),
        ).alias("k")
    )
    return best.select("save_id", "k.last_modified", "k.polled_at")


def latest_snapshots(snapshots: DataFrame, max_broadcast: int = MAX_BROADCAST_SAVES) -> DataFrame:
    """Full rows of each save's newest loaded snapshot, exactly one per save.

    For a file scan, every poll gets a physical row id; per save a hash
    aggregate keeps the file and id of the best poll (``max_by`` under one decimal
    order key, partially aggregated, so a save holding many polls never
    gathers in one task); the keys are written once to the checkpoint folder,
    so sizing them and joining them costs one aggregation. Then only the files that hold a best poll are opened. A left-semi join on ``(save_id, row id)`` then
    brings back exactly the winning rows: with a size-checked broadcast of the
    keys when they fit, so the snapshot table is read once and never
    shuffled. Exact repeats of a poll have different row ids, so one wins.
    Other inputs (streaming batches, built frames) fall back to a semi-join
    on the three-column key and drop repeats among the winners, if there are any.
    """
    tagged = _with_row_id(snapshots)
    if tagged is None:
        return _latest_by_key(snapshots, max_broadcast)
    loaded = tagged.filter(F.col("exists") & F.col("profiles").isNotNull())
    newest = [F.max_by(c, _order_key(loaded)).alias(c) for c in ("__row", "__file")]
    keys = cut_lineage(loaded.groupBy("save_id").agg(*newest))
    # A filter on nothing but the file's name is applied when files are listed, so the others aren't opened.
    files = [r["__file"] for r in keys.select("__file").distinct().limit(MAX_LISTED_FILES + 1).collect()]
    if len(files) <= MAX_LISTED_FILES:
        loaded = loaded.where(F.xxhash64("_metadata.file_path").isin(files)) if files else loaded
    keys = keys.drop("__file")
    if keys.count() <= max_broadcast:
        keys = F.broadcast(keys)
    return loaded.join(keys, ["save_id", "__row"], "left_semi").drop("__row", "__file")


def _latest_by_key(snapshots: DataFrame, max_broadcast: int) -> DataFrame:
    columns = ["save_id", "last_modified", "polled_at"]
    loaded = snapshots.filter(F.col("exists") & F.col("profiles").isNotNull())
    newest = F.struct(F.col("last_modified").isNull(), -F.col("last_modified"), F.col("polled_at"))
    keys = cut_lineage(loaded.groupBy(*columns).agg(F.count("*").alias("n")).groupBy("save_id").agg(
        F.min_by(F.struct("last_modified", "polled_at", "n"), newest).alias("k")).select("save_id", "k.*"))
    small = F.broadcast(keys) if keys.count() <= max_broadcast else keys
    winners = loaded.join(small, [loaded[c].eqNullSafe(small[c]) for c in columns], "left_semi")
    # Whole rows are shuffled only if a newest poll is repeated.
    return winners if keys.where("n > 1").isEmpty() else winners.dropDuplicates(columns)


def latest_snapshot_summary(latest: DataFrame) -> DataFrame:
    """Summary columns of the newest snapshots (array sizes instead of arrays)."""
    return latest.select(
        "save_id", "last_modified", "polled_at", "account_id", "version",
        F.size("profiles").cast("int").alias("profiles"), F.size("slots.hp").cast("int").alias("slots"),
    )


def _slot_count(latest: DataFrame) -> Column:
    """Slots in both arrays; none when either is null. Reads one field of the slots, not their bitmaps."""
    size = lambda name: F.greatest(F.coalesce(F.size(name), F.lit(0)), F.lit(0))
    return F.least(size("profiles"), size("slots.hp"))


def _active_slot(latest: DataFrame) -> Column:
    """The first active slot of a snapshot, else 0."""
    flags = F.coalesce(F.col("active_profiles"), F.array().cast("array<boolean>"))
    return F.greatest(F.array_position(flags, True) - 1, F.lit(0)).cast("int")


def zip_slots(latest: DataFrame, bitmaps: bool = True) -> DataFrame:
    """One row per save and slot index below both array sizes.

    Carries ``active`` (false when the flag is missing), the save's ``active_slot``,
    the ``profile`` struct and the ``data`` struct of the slot. Narrow: no shuffle. Without
    ``bitmaps``, ``data`` has no ``event_flags`` and they aren't read.
    """
    n = _slot_count(latest)
    fields = [f for f in latest.schema["slots"].dataType.elementType.names if bitmaps or f != "event_flags"]
    data = [F.col("slots").alias("data")] if bitmaps else [F.col(f"slots.{f}").alias(f) for f in fields]
    pairs = F.slice(F.arrays_zip(F.col("profiles").alias("profile"), *data), 1, n)
    return latest.select(
        "save_id", "last_modified", "account_id", "version", "active_profiles", _active_slot(latest).alias("active_slot"),
        F.posexplode(pairs).alias("slot", "p"),
    ).select(
        "save_id",
        F.col("slot").cast("int").alias("slot"),
        F.coalesce(F.get(F.col("active_profiles"), F.col("slot")), F.lit(False)).alias("active"),
        "active_slot", "last_modified", "account_id", "version",
        F.col("p.profile").alias("profile"),
        (F.col("p.data") if bitmaps else F.struct(*[F.col(f"p.{f}").alias(f) for f in fields])).alias("data"),
    )


def zip_slots_view(pairs: DataFrame) -> DataFrame:
    """Slot pairs as flat columns: active flag, name, level and bitmap length."""
    return pairs.select(
        "save_id", "slot", "active",
        F.col("profile.character_name").alias("character_name"),
        F.col("profile.level").alias("level"),
        F.octet_length("data.event_flags").cast("int").alias("bitmap_bytes"),
    )


# ---------------------------------------------------------------- bit tests


def flag_catalog(site_rows: DataFrame, boss_rows: DataFrame) -> DataFrame:
    """Distinct ``(kind, id, offset, bit_mask)`` entries of the published flag catalogs."""
    sites = site_rows.select(F.lit("site").alias("kind"), "id", "offset", "bit_mask")
    bosses = boss_rows.select(F.lit("boss").alias("kind"), "id", "offset", "bit_mask")
    return sites.unionByName(bosses).distinct()


def _test(bitmap: Column, entry: Column) -> Column:
    return (byte_at(bitmap, entry["offset"]).bitwiseAND(entry["bit_mask"].cast("int"))) != 0


def _inline_addresses(catalog: DataFrame) -> Column:
    """The whole (small) catalog as one sorted array, evaluated once as a scalar subquery."""
    entry = F.struct("offset", "bit_mask", "kind", "id")
    return catalog.select(F.sort_array(F.collect_list(entry))).scalar()


def catalog_fits_inline(catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> bool:
    """Size check before inlining the catalog into every task (one count job)."""
    return catalog.count() <= limit


def slot_flag_tests(pairs: DataFrame, catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """Per slot (or per slot and bitmap slice) an array ``tests`` of ``(kind, id, is_set)``.

    A catalog within ``limit`` entries is attached to every slot row as one
    array, and the bits are tested in place with no shuffle. A larger catalog
    is cut into chunks by byte offset; each slot's bitmap is cut the same way
    and the slices are joined to their chunk, salted so that no chunk lands
    in one task. ``is_set`` is null past the bitmap's end.
    """
    keys = pairs.select("save_id", "slot", F.col("data.event_flags").alias("bitmap"))
    if catalog_fits_inline(catalog, limit):
        keys = keys.withColumn("addrs", _inline_addresses(catalog))
        return keys.select(
            "save_id", "slot",
            F.transform("addrs", lambda a: F.struct(a["kind"].alias("kind"), a["id"].alias("id"),
                                                  _test(F.col("bitmap"), a).alias("is_set"))).alias("tests"),
        )
    chunk = F.floor(F.col("offset") / F.lit(CHUNK_BYTES)).cast("long")
    cat = catalog.withColumn("chunk", chunk).withColumn("local", F.col("offset") - F.col("chunk") * CHUNK_BYTES)
    chunks = cat.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct(F.col("local").alias("offset"), "bit_mask", "kind", "id"))).alias("addrs")
    )
    max_chunk = cat.agg(F.max("chunk")).first()[0]
    salted_chunks = chunks.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(CHUNK_SALT - 1))))
    slices = keys.select(
        "save_id", "slot", "bitmap",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(int(max_chunk)).cast("long"))).alias("chunk"),
    ).select(
        "save_id", "slot", "chunk",
        F.substring(F.col("bitmap"), F.col("chunk").cast("int") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("bitmap"),
        F.pmod(F.xxhash64("save_id", "slot"), F.lit(CHUNK_SALT)).cast("int").alias("salt"),
    )
    joined = slices.join(salted_chunks, ["chunk", "salt"])
    return joined.select(
        "save_id", "slot",
        F.transform("addrs", lambda a: F.struct(a["kind"].alias("kind"), a["id"].alias("id"),
                                                _test(F.col("bitmap"), a).alias("is_set"))).alias("tests"),
    )


def flags_set(tests: DataFrame) -> DataFrame:
    """One row per slot and catalog id with at least one set entry."""
    hit = F.filter("tests", lambda t: F.coalesce(t["is_set"], F.lit(False)))
    return tests.select("save_id", "slot", F.inline(hit)).select("save_id", "slot", "kind", "id").distinct()


def with_done_ids(pairs: DataFrame, catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """``pairs`` with arrays ``boss_ids`` and ``site_ids``: the distinct ids, in order, with at least one bit set.

    An inlined catalog is grouped by bitmap byte, and entries are looked at only where the slot's byte isn't zero. Nothing
    is shuffled, and no array holds more than the ids done.
    """
    kinds = ("boss", "site")
    if not catalog_fits_inline(catalog, limit):
        done = flags_set(slot_flag_tests(pairs, catalog, limit)).groupBy("save_id", "slot").agg(
            *[F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("id")))).alias(f"{k}_ids") for k in kinds])
        ids = [F.coalesce(f"{k}_ids", F.array().cast("array<bigint>")).alias(f"{k}_ids") for k in kinds]
        return pairs.join(done, ["save_id", "slot"], "left").select(*pairs.columns, *ids)
    bitmap = F.col("data.event_flags")

    def by_byte(kind: str) -> Column:
        entries = catalog.filter(F.col("kind") == kind).groupBy("offset").agg(F.collect_list(F.struct("bit_mask", "id")).alias("entries"))
        return entries.select(F.collect_list(F.struct("offset", "entries"))).scalar()

    def done_ids(kind: str) -> Column:
        def found(bitmap: Column) -> Column:
            live = F.filter(f"__{kind}", lambda b: F.substring(bitmap, b["offset"] + F.lit(1), F.lit(1)) > F.lit(b"\x00"))
            hits = F.transform(live, lambda b: F.filter(b["entries"], lambda e: byte_at(bitmap, b["offset"]).bitwiseAND(e["bit_mask"].cast("int")) != 0))
            return F.sort_array(F.array_distinct(F.flatten(F.transform(hits, lambda h: h["id"]))))

        # As an array's element the bitmap is taken from its row once, not for every test.
        ids = F.get(F.transform(F.array(bitmap), found), F.lit(0))
        return F.when(F.octet_length(bitmap) > 0, ids).otherwise(F.array().cast("array<bigint>"))

    return pairs.withColumns({f"__{k}": by_byte(k) for k in kinds}).select(*pairs.columns, *[done_ids(k).alias(f"{k}_ids") for k in kinds])


def _ranked_flags(pairs: DataFrame, catalog: DataFrame, limit: int) -> DataFrame:
    """Set ids of each slot and kind with their ``position`` in order of id."""
    done = with_done_ids(pairs.select("save_id", "slot", "data"), catalog, limit)
    kinds = [F.struct(F.lit(k).alias("kind"), F.col(f"{k}_ids").alias("ids")) for k in ("boss", "site")]
    return done.select("save_id", "slot", F.inline(F.array(*kinds))).select("save_id", "slot", "kind", F.posexplode("ids").alias("position", "id"))


def slot_flags_set(pairs: DataFrame, catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """Per slot, the catalog ids with at least one set entry."""
    return _ranked_flags(pairs, catalog, limit).select("save_id", "slot", "kind", "id")


def flag_matrix(pairs: DataFrame, catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES, details: DataFrame | None = None) -> DataFrame:
    """Every slot against every distinct catalog id: true, false, or null past the bitmap.

    ``details`` has one row per ``kind`` and ``id`` at most; its other columns are added. They join the catalog, not the matrix.
    """
    one_per_id = catalog.groupBy("kind", "id").agg(
        F.min(F.struct("offset", "bit_mask")).alias("a")
    ).select("kind", "id", "a.offset", "a.bit_mask")
    more = [] if details is None else [c for c in details.columns if c not in ("kind", "id")]
    if not catalog_fits_inline(one_per_id, limit):
        matrix = slot_flag_tests(pairs, one_per_id, limit).select("save_id", "slot", F.inline("tests"))
        matrix = matrix if details is None else matrix.join(details, ["kind", "id"], "left")
        return matrix.select("save_id", "slot", "kind", "id", "is_set", *more)
    entries = one_per_id if details is None else one_per_id.join(details, ["kind", "id"], "left")
    listed = entries.select(F.collect_list(F.struct("kind", "id", "offset", "bit_mask", *more))).scalar()
    tests = pairs.select("save_id", "slot", F.col("data.event_flags").alias("bitmap"), listed.alias("entries")).select(
        "save_id", "slot", "bitmap", F.inline("entries"))
    is_set = byte_at(F.col("bitmap"), F.col("offset")).bitwiseAND(F.col("bit_mask").cast("int")) != 0
    return tests.select("save_id", "slot", "kind", "id", is_set.alias("is_set"), *more)


def with_progress(pairs: DataFrame, catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """``pairs`` with the numbers of distinct ``bosses`` and ``sites`` done."""
    count = lambda ids: F.size(ids).cast("long")
    return with_done_ids(pairs, catalog, limit).select(*pairs.columns, count("boss_ids").alias("bosses"), count("site_ids").alias("sites"))


def slot_progress(pairs: DataFrame, catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """Per-slot ``(save_id, slot, bosses, sites)``, choosing the shuffle-free path when it can."""
    return with_progress(pairs, catalog, limit).select("save_id", "slot", "bosses", "sites")


def enrich_flag_ids(pairs: DataFrame, catalog: DataFrame, published: DataFrame, areas: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """Set bosses and sites of each slot in id order, with their flag, map id and area text.

    ``published`` has ``kind``, ``id``, ``flag_id`` and ``map_id``; of rows that share an id one is taken. ``areas`` has
    ``kind``, ``map_id`` and ``area``. Both are joined first, so the flags meet one small table and aren't shuffled.
    """
    one = published.groupBy("kind", "id").agg(F.min(F.struct("flag_id", "map_id")).alias("p")).select("kind", "id", "p.*")
    details = one.join(areas, ["kind", "map_id"], "left")
    details = F.broadcast(details) if catalog_fits_inline(catalog, limit) else details
    return _ranked_flags(pairs, catalog, limit).join(details, ["kind", "id"]).select(
        "save_id", "slot", "kind", "id", "position", "flag_id", "map_id", "area")


def boss_first_defeats(snapshots: DataFrame, catalog: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """Per slot and boss, the first save version in which it is defeated, the version before, and the level and play time then.

    Each version counts once, by its earliest poll. Bits are tested where the polls are read, and only the ids found go
    on, so neither repeated polls nor a save with very many of them move bitmaps. Of each version only the ids that the
    one before it lacks are compared.
    """
    known = F.col("exists") & F.col("profiles").isNotNull() & F.col("last_modified").isNotNull()
    tagged = _with_row_id(snapshots)
    if tagged is None:
        tagged = snapshots.filter(known).dropDuplicates(["save_id", "last_modified", "polled_at"]).withColumn("__row", F.xxhash64("polled_at"))
    loaded = tagged.filter(known)
    versions = cut_lineage(loaded.groupBy("save_id", "last_modified").agg(F.min(F.struct("polled_at", "__row")).alias("v")).select(
        "save_id", "last_modified", "v.__row"))
    if versions.count() <= MAX_BROADCAST_SAVES:
        versions = F.broadcast(versions)

    pairs = zip_slots(loaded.withColumn("save_id", F.struct("save_id", "last_modified", "__row")))
    done = with_done_ids(pairs.select("save_id", "slot", "profile", "data"), catalog.filter(F.col("kind") == "boss"), limit).select(
        "save_id.*", "slot", F.col("profile.level").alias("level"), F.col("profile.seconds_played").alias("seconds_played"), "boss_ids")
    # Not a semi-join: that would be moved below the bit tests, where it could shuffle bitmaps.
    done = done.join(versions, ["save_id", "last_modified", "__row"])
    before = lambda c: F.lag(c).over(Window.partitionBy("save_id", "slot").orderBy("last_modified"))
    steps = done.select("*", before("last_modified").alias("last_before"), before("boss_ids").alias("earlier"))
    new = F.array_except("boss_ids", F.coalesce("earlier", F.array().cast("array<bigint>")))
    at_first = lambda c: F.min_by(c, "last_modified").alias(c)
    return steps.select("save_id", "slot", F.explode(new).alias("id"), "last_modified", "last_before", "level", "seconds_played").groupBy(
        "save_id", "slot", "id").agg(F.min("last_modified").alias("first_seen"), *map(at_first, ("last_before", "level", "seconds_played")))


# ---------------------------------------------------------------- profiles


def slot_profile(pairs: DataFrame, *more: str) -> DataFrame:
    """Per slot profile and detail fields, and the columns ``more``; the map id is read little-endian from four bytes."""
    p, d = F.col("profile"), F.col("data")
    return pairs.select(
        "save_id", "slot",
        p["character_name"].alias("character_name"),
        p["level"].alias("level"),
        p["seconds_played"].alias("seconds_played"),
        d["runes"].alias("runes"),
        p["runes_memory"].alias("runes_memory"),
        d["total_deaths_count"].alias("deaths"),
        d["last_rested_grace"].alias("last_grace"),
        le_uint32(p["map_id"]).alias("map_id"),
        F.array(*[d[a] for a in ("vigor", "mind", "endurance", "strength", "dexterity",
                                 "intelligence", "faith", "arcane")]).alias("attrs"),
        F.array(d["hp"], d["max_hp"], d["base_max_hp"]).alias("hp"),
        F.array(d["fp"], d["max_fp"], d["base_max_fp"]).alias("fp"),
        F.array(d["sp"], d["max_sp"], d["base_max_sp"]).alias("sp"),
        *more,
    )


def snapshot_summary(latest: DataFrame) -> DataFrame:
    """Per save: slot names in order, slots with level > 0, first active slot (else 0)."""
    n = _slot_count(latest)
    names_ = F.transform(F.slice("profiles", 1, F.greatest(n, F.lit(0))), lambda p: p["character_name"])
    levels = F.transform(F.slice("profiles", 1, F.greatest(n, F.lit(0))), lambda p: p["level"])
    return latest.select(
        "save_id", "account_id", "version",
        F.when(n > 0, names_).otherwise(F.array().cast("array<string>")).alias("slot_names"),
        F.when(n > 0, F.size(F.filter(levels, lambda lv: lv > 0))).otherwise(0).cast("int").alias("slot_count"),
        _active_slot(latest).alias("active_slot"),
    )


def reconcile_fields(pairs: DataFrame) -> DataFrame:
    """Slots whose profile and slot detail disagree on ``runes_memory`` (null-safe)."""
    a, b = F.col("profile.runes_memory"), F.col("data.runes_memory")
    return pairs.filter(~a.eqNullSafe(b)).select(
        "save_id", "slot", a.alias("profile_runes_memory"), b.alias("slot_runes_memory")
    )


def loadout(pairs: DataFrame) -> DataFrame:
    """Equipment split into (id, level) arrays per hand, arrows and bolts, plus the display rows."""
    d = F.col("data")

    def arr(*names):
        return F.array(*[split_packed_id(d[n]) for n in names])

    return pairs.select(
        "save_id", "slot",
        arr("left_hand_armament1", "left_hand_armament2", "left_hand_armament3").alias("left"),
        arr("right_hand_armament1", "right_hand_armament2", "right_hand_armament3").alias("right"),
        arr("arrows1", "arrows2").alias("arrows"),
        arr("bolts1", "bolts2").alias("bolts"),
        d["spell_ids"].alias("spells"),
    ).withColumn("right_row", F.concat("right", "arrows")).withColumn("left_row", F.concat("left", "bolts"))


def profile_metrics(pairs: DataFrame) -> DataFrame:
    """Handle, half-up hours and gauge percentages (null when the maximum is 0 or unknown)."""
    p, d = F.col("profile"), F.col("data")

    def pct(cur: str, mx: str) -> Column:
        m = d[mx]
        return F.when((m != 0) & m.isNotNull(), F.lit(100.0) * d[cur].cast("double") / m.cast("double"))

    acct = F.col("account_id").cast("string")
    return pairs.select(
        "save_id", "slot",
        F.concat(p["character_name"], F.lit("#"), F.substring(acct, -4, 4)).alias("handle"),
        (F.call_function("div", p["seconds_played"] + F.lit(180), F.lit(360)).cast("double") / F.lit(10.0)).alias("hours"),
        pct("hp", "max_hp").alias("hp_pct"),
        pct("fp", "max_fp").alias("fp_pct"),
        pct("sp", "max_sp").alias("sp_pct"),
    )


def progress_report(progress: DataFrame) -> DataFrame:
    """Character fields and progress of each slot, from the result of ``with_progress``."""
    return progress.select(
        "save_id", "slot", "last_modified",
        F.col("profile.character_name").alias("character_name"),
        F.col("profile.level").alias("level"),
        F.col("profile.seconds_played").alias("seconds_played"),
        F.col("data.total_deaths_count").alias("deaths"),
        "active", "bosses", "sites",
    )


def selected_slots(pairs: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """The pair of each save's selected slot: the one ``requested`` (``save_id``, ``slot``), else the first active one."""
    selected = F.col("active_slot")
    if requested is not None:
        pairs = pairs.join(requested.select("save_id", F.col("slot").alias("__requested")), "save_id", "left")
        selected = F.coalesce("__requested", selected)
    return pairs.filter(F.col("slot") == selected).drop("__requested")


def selected_slot_info(progress: DataFrame) -> DataFrame:
    """Headline record of each selected slot, from the result of ``with_progress``."""
    return slot_profile(progress, "account_id", "bosses", "sites").select(
        "save_id", "slot",
        F.col("character_name").alias("role_name"),
        F.col("seconds_played").alias("duration"),
        F.col("account_id").cast("string").alias("account_id"),
        "level",
        F.col("runes").alias("rune"),
        F.col("bosses").alias("boss"),
        F.col("sites").alias("grace"),
        F.col("deaths").alias("death"),
        "attrs", "hp", "fp", "sp",
    )


def snapshot_status(snapshots: DataFrame, keys: DataFrame, as_of: int) -> DataFrame:
    """Per watched path: its last poll, the file's age, and missing, stale or current.

    Of polls of one path at the same instant the last is that with the largest save id, then version, then size. All columns
    come from that one poll.
    """
    fields = ("save_id", "last_modified", "file_size", "exists")
    last = snapshots.groupBy("path").agg(F.max(F.struct("polled_at", *fields)).alias("p")).select("path", *[f"p.{c}" for c in fields])
    loaded = keys.select("save_id", F.col("last_modified").alias("loaded_version"))
    j = last.join(loaded, "save_id", "left")
    missing = ~F.col("exists")
    lm = F.when(missing, F.lit(0)).otherwise(F.col("last_modified")).cast("long")
    return j.select(
        "path", "save_id", "exists",
        lm.alias("last_modified"),
        F.when(missing, F.lit(0)).otherwise(F.col("file_size")).cast("long").alias("file_size"),
        F.when(missing, F.lit(None)).otherwise(F.lit(as_of) - F.col("last_modified")).cast("long").alias("age_seconds"),
        "loaded_version",
        F.when(missing, "missing")
        .when(F.col("loaded_version") >= F.col("last_modified"), "current")
        .otherwise("stale").alias("status"),
    )


def boss_clear_rates(pairs: DataFrame, catalog: DataFrame, bosses: DataFrame, limit: int = MAX_INLINE_ADDRESSES) -> DataFrame:
    """For each published boss: played slots (level > 0), how many cleared it, and the share.

    One pass over the slots: each played slot emits its distinct set boss ids
    plus one null marker, the published ids join in with a zero, and a single
    partially aggregated sum per id gives the clears (and, under the marker,
    the number of played slots). The total is spread with a window over that
    small result, which has one row per boss plus one.
    """
    played = pairs.filter(F.col("profile.level") > 0)
    done = with_done_ids(played, catalog.filter(F.col("kind") == "boss"), limit)
    seen = done.select(F.explode(F.concat(F.array(F.lit(None).cast("long")), "boss_ids")).alias("id"))
    rows = (
        bosses.select(F.col("id").cast("long").alias("id"), F.lit(0).alias("n"), F.lit(True).alias("published"))
        .unionByName(seen.select("id", F.lit(1).alias("n"), F.lit(False).alias("published")))
    )
    counts = rows.groupBy("id").agg(F.sum("n").cast("long").alias("n"), F.max("published").alias("published"))
    total = F.coalesce(F.max(F.when(F.col("id").isNull(), F.col("n"))).over(Window.partitionBy()), F.lit(0)).cast("long")
    out = counts.withColumn("slots", total).filter(F.col("published"))
    return out.select(
        "id", "slots", F.col("n").alias("cleared"),
        F.when(F.col("slots") > 0, F.col("n").cast("double") / F.col("slots").cast("double")).alias("share"),
    )


def equipment_report(loadouts: DataFrame, weapons: DataFrame, goods: DataFrame, names: DataFrame) -> DataFrame:
    """Each displayed weapon and spell of a slot with icon, type and display name.

    ``weapons``/``goods`` are published data rows (one picked per id); ``names``
    is ``(catalog, id, text)`` in the display language. Empty weapon slots keep
    their place with icon 0, no type and an empty name; empty spells go.
    """
    kept = F.filter("spells", lambda s: s.isNull() | (s != F.lit(EMPTY_SPELL)))

    def shown(row: str, catalog: str, items: Column, id_: Callable[[Column], Column], level: Callable[[Column], Column]) -> Column:
        entries = F.transform(items, lambda x, i: F.struct(
            F.lit(row).alias("row"), F.lit(catalog).alias("catalog"), i.cast("int").alias("position"),
            id_(x).cast("long").alias("id"), level(x).cast("long").alias("level")))
        return F.coalesce(entries, F.array().cast("array<struct<row: string, catalog: string, position: int, id: bigint, level: bigint>>"))

    arms = [shown(row, "weapon", F.col(f"{row}_row"), lambda w: w["id"], lambda w: w["level"]) for row in ("right", "left")]
    spells = shown("spells", "goods", kept, lambda s: s, lambda s: F.lit(None))
    rows = loadouts.select("save_id", "slot", F.inline(F.concat(*arms, spells)))

    details = None
    for catalog, table in (("weapon", weapons), ("goods", goods)):
        one = table.groupBy("id").agg(F.any_value("icon_id").alias("icon_id"), F.any_value(F.col("type").cast("string")).alias("type"))
        one = one.select(F.lit(catalog).alias("catalog"), "id", "icon_id", "type")
        details = one if details is None else details.unionByName(one)
    joined = rows.join(details, ["catalog", "id"], "left").join(
        names.select("catalog", "id", F.col("text").alias("name")), ["catalog", "id"], "left")
    is_empty = (F.col("catalog") == "weapon") & F.col("id").isin(*EMPTY_WEAPONS)
    return joined.select(
        "save_id", "slot", "row", "position", "id", "level",
        F.when(is_empty, F.lit(0)).otherwise(F.coalesce("icon_id", F.lit(0))).cast("long").alias("icon_id"),
        F.when(is_empty, F.lit(None)).otherwise(F.col("type")).cast("string").alias("type"),
        F.when(is_empty, F.lit("")).otherwise(F.coalesce(F.col("name"), F.col("id").cast("string"))).alias("name"),
    )


def write_report(report: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a per-slot report as Parquet clustered by save and sorted by ``(save_id, slot)``.

    Hash-partitioning on ``save_id`` keeps each save's rows in one file, so a
    reader looking up saves touches few files.
    """
    n = partitions or int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    report.repartition(n, "save_id").sortWithinPartitions("save_id", "slot").write.mode("overwrite").parquet(path)
