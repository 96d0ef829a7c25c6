"""Shared building blocks of the end-to-end plans: table reads and the catalog chain."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog import LANGS
from emberlog.operators import assets as ast
from emberlog.operators import catalog as cat
from emberlog.operators import text as txt
from emberlog.session import read_table

PUBLISHED_INSTALL = "inst00000"  # the install whose icons the catalogs publish
MAX_SHARED_FOLDERS = 4  # data folders whose game-content tables stay cached per session

# Cached game-content frames shared by all plans of a session: {(session, folder): {name: frame}}.
# Oldest folders are released first, and a folder whose tables have changed is released before its next use.
_SHARED: dict[tuple[str, str], dict[str, DataFrame]] = {}
_FILES: dict[tuple[str, str], list[tuple]] = {}


def _session_key(spark: SparkSession, root: str) -> tuple[str, str]:
    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = str(id(spark))
    return app, root


def _listing(spark: SparkSession, root: str) -> list[tuple]:
    """Name, size and time of every table under ``root``, read through Spark's file systems."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in files.listStatus(folder))


def release(spark: SparkSession, root: str | None = None) -> None:
    """Drop the cached game-content tables of one data folder (or all) for this session.

    Plans cache texts, names and catalogs per session and folder so that
    successive reports share them; changed tables are noticed and read again.
    """
    app = _session_key(spark, "")[0]
    for key in [k for k in _SHARED if k[0] == app and (root is None or k[1] == root)]:
        for df in _SHARED.pop(key).values():
            df.unpersist()


def _shared(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    key, files = _session_key(spark, root), _listing(spark, root)
    if key in _SHARED and _FILES.get(key) != files:
        release(spark, root)
    if key not in _SHARED:
        _FILES[key] = files
        mine = [k for k in _SHARED if k[0] == key[0]]
        while len(mine) >= MAX_SHARED_FOLDERS:
            release(spark, mine.pop(0)[1])
        _SHARED[key] = {}
    return _SHARED[key]


@dataclass
class Game:
    """Lazily read tables of one data folder and the catalog chain built on them.

    Each property is a lazy DataFrame; nothing runs until an action. Reusing
    one ``Game`` lets several outputs share subplans (Spark reuses exchanges).
    """

    spark: SparkSession
    root: str
    langs: tuple[str, ...] = LANGS
    install: str = PUBLISHED_INSTALL
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def _memo(self, key, build, keep: bool = False):
        """Build a frame once per ``Game``; ``keep`` caches it in the executors.

        Only game-content tables are kept (texts, names, catalogs): they grow
        with the game, not with installs or players. Kept frames are shared by
        all plans of the session over the same folder (see :func:`release`), so
        successive reports reuse one cached copy instead of adding more.
        """
        if key not in self._cache:
            if keep:
                shared = _shared(self.spark, self.root)
                name = f"{key}:{','.join(self.langs)}:{self.install}"
                if name not in shared:
                    shared[name] = build().persist()
                self._cache[key] = shared[name]
            else:
                self._cache[key] = build()
        return self._cache[key]

    # -- text
    @property
    def messages(self) -> DataFrame:
        """Wide text table with source positions kept."""
        return self._memo(
            "messages", lambda: txt.message_table(self.table("message_entries"), self.langs, keep_positions=True), keep=True
        )

    @property
    def names(self) -> DataFrame:
        return self._memo("names", lambda: txt.scan_name_list(self.table("name_lines"))[0], keep=True)

    # -- catalogs
    @property
    def site_full(self) -> DataFrame:
        return self._memo("site_full", lambda: cat.site_catalog_full(self.table("place_params"), self.messages, self.langs))

    @property
    def boss_full(self) -> DataFrame:
        return self._memo(
            "boss_full", lambda: cat.boss_catalog_full(self.table("place_params"), self.names, self.messages, self.langs),
            keep=True,
        )

    @property
    def icon_ids(self) -> DataFrame:
        items = self.table("item_params")
        return items.filter(F.col("param").isin("WeaponParam", "GoodsParam")).select("icon_id")

    @property
    def manifest(self) -> DataFrame:
        return self._memo("manifest", lambda: ast.asset_manifest(self.icon_ids, self.table("blobs"), self.install))

    def items(self, catalog: str, icons: bool = True) -> DataFrame:
        """The full 'weapon' or 'goods' catalog. Without ``icons`` it has no icon path, and no file contents are read for it."""
        param, tag = {"weapon": ("WeaponParam", "WeaponName"), "goods": ("GoodsParam", "GoodsName")}[catalog]
        return self._memo(f"{catalog}_items:{icons}", lambda: cat.item_catalog_full(
            self.table("item_params"), self.messages, self.manifest if icons else None, param, tag, self.langs))

    @property
    def weapon_full(self) -> DataFrame:
        return self.items("weapon")

    @property
    def goods_full(self) -> DataFrame:
        return self.items("goods")

    # -- published rows (texts still attached)
    @property
    def site_kept(self) -> DataFrame:
        return self._memo("site_kept", lambda: cat.publish_site(self.site_full, self.table("block_map")))

    @property
    def boss_kept(self) -> DataFrame:
        return self._memo("boss_kept", lambda: cat.publish_boss(self.boss_full, self.table("block_map"), self.langs))

    def kept(self, catalog: str, icons: bool = True) -> DataFrame:
        """Published rows of one catalog with their texts; see :meth:`items` for ``icons``."""
        if catalog in ("site", "boss"):
            return getattr(self, f"{catalog}_kept")
        publish = {"weapon": cat.publish_items, "goods": cat.publish_goods}[catalog]
        return self._memo(f"{catalog}_kept:{icons}", lambda: publish(self.items(catalog, icons)))

    def published(self, catalog: str, icons: bool = True) -> DataFrame:
        """Data rows of one published catalog ('site', 'boss', 'weapon', 'goods'); items have no path without ``icons``."""
        cols = {"site": cat.SITE_DATA, "boss": cat.BOSS_DATA, "weapon": cat.WEAPON_DATA, "goods": cat.GOODS_DATA}[catalog]
        return self.kept(catalog, icons).select(*[c for c in cols if icons or c != "path"])

    def texts(self, catalog: str) -> DataFrame:
        fields = {
            "site": {"name": "id", "map_name": "map_id"},
            "boss": {"name": "id", "map_name": "map_text_id"},
            "weapon": {"name": "id"},
            "goods": {"name": "id"},
        }[catalog]
        return cat.text_maps(self.kept(catalog, icons=False), catalog, fields, self.langs)

    @property
    def flag_catalog(self) -> DataFrame:
        from emberlog.operators.snapshots import flag_catalog

        return self._memo("flag_catalog", lambda: flag_catalog(self.site_kept, self.boss_kept), keep=True)
