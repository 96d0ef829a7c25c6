"""Archive manifests, container expansion with lineage, and directory browsing.

Index and manifest work is plain DataFrame code. Decoding zip and gzip
payloads needs Python codecs, so it runs in Arrow-batched tasks over the
blobs that are containers (sniffed with Spark first); everything around the
decoders (sniffing, paths, hashes, counts, joins) stays in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emberlog.functions.formats import extension_label, sniff_column
from emberlog.session import cut_lineage, existing_table
from emberlog.sources.containers import DECODERS, Decoder, expanded

# ---------------------------------------------------------------- index and manifest


def resolve_name_hash(index: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each index entry with the path whose hash equals its ``name_hash`` (null if unknown).

    Hashes are ``decimal(20,0)``, so the full unsigned 64-bit range compares
    exactly. The dictionary has one row per hash, so no entry multiplies.
    """
    d = dictionary.select(F.col("name_hash").alias("__h"), F.col("path"))
    return index.join(d, index["name_hash"] == d["__h"], "left").drop("__h")


def pack_manifest(index: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Manifest rows: resolved path, sizes (0 means unknown), checksum and written size."""
    r = resolve_name_hash(index, dictionary)
    return r.select(
        "pack",
        "path",
        F.col("padded_size").alias("size"),
        F.nullif(F.col("unpadded_size"), F.lit(0)).alias("actual_size"),
        F.when(F.col("path").isNotNull(), F.col("padded_size")).alias("on_disk_size"),
        F.col("sha_hash").alias("checksum"),
        F.col("name_hash").alias("path_hash"),
        F.col("file_offset").alias("offset"),
        "aes_key",
    )


def write_manifest(manifest: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a manifest as Parquet partitioned by pack, sorted by path (nulls last) within each pack.

    With ``mode='overwrite'`` and dynamic partition overwrite, only the packs
    present in ``manifest`` are replaced.
    """
    (
        manifest.repartition("pack")
        .sortWithinPartitions(F.col("pack"), F.col("path").asc_nulls_last())
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pack")
        .parquet(path)
    )


def pack_byte_totals(index: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per pack: entries, entries with an unknown hash, and padded bytes."""
    r = resolve_name_hash(index, dictionary)
    return r.groupBy("pack").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("path").isNull()).cast("long").alias("unknown_entries"),
        F.sum("padded_size").cast("long").alias("padded_bytes"),
    )


# ---------------------------------------------------------------- files


def scan_file_tree(blobs: DataFrame, grouped_folders: Sequence[str] = ("map", "asset")) -> DataFrame:
    """Files of each install as relative paths, grouped into work units by leading folder.

    A unit is the first folder of the relative path; under the grouped folders
    it is the first two segments. A file directly in the install root (or
    directly in a grouped folder) is its own unit.
    """
    install = F.substring_index("path", "/", 1)
    rel = F.substr(F.col("path"), F.length(install) + F.lit(2))
    return blobs.select(install.alias("install"), rel.alias("rel_path")).withColumn(
        "unit", _unit(F.col("rel_path"), grouped_folders)
    )


def _unit(rel: Column, grouped_folders: Sequence[str]) -> Column:
    seg = F.split(rel, "/")
    first = F.get(seg, 0)
    return F.when(first.isin(*grouped_folders) & (F.size(seg) >= 2), F.concat_ws("/", first, F.get(seg, 1))).otherwise(first)


def sniff_format(blobs: DataFrame) -> DataFrame:
    """Format of each blob: first matching signature, else the upper-cased extension."""
    fmt_data = sniff_column(F.col("content"))
    fmt_path = extension_label(F.col("path"))
    return blobs.select("path", fmt_data.alias("fmt_data"), fmt_path.alias("fmt_path")).withColumn(
        "fmt", F.coalesce("fmt_data", "fmt_path")
    )


def pair_header_data(blobs: DataFrame) -> DataFrame:
    """Each split-binder header with its data half ('bhd' -> 'bdt' in the last suffix), or null."""
    paths = blobs.select("path")
    name = F.substring_index("path", "/", -1)
    suffix = F.when(name.contains("."), F.substring_index(name, ".", -1))
    headers = paths.filter(suffix.contains("bhd")).select(
        F.col("path").alias("header_path"),
        F.concat(
            F.substring(F.col("path"), F.lit(1), F.length("path") - F.length(suffix)),
            F.replace(suffix, F.lit("bhd"), F.lit("bdt")),
        ).alias("__want"),
    )
    data = paths.select(F.col("path").alias("data_path"))
    return headers.join(data, headers["__want"] == data["data_path"], "left").select("header_path", "data_path")


# ---------------------------------------------------------------- containers

EDGE_SCHEMA = (
    "record string, parent_hash string, src_path string, src_hash string, dst_path string, dst_hash string, "
    "original_path string, size bigint, method string, fmt string, error string, top_path string"
)
LISTING_SCHEMA = (
    "record string, container string, id bigint, name string, size bigint, compression string, flag string, "
    "path string, error string"
)


def expandable_blobs(blobs: DataFrame, decoders: Sequence[Decoder] = DECODERS) -> DataFrame:
    """Blobs whose format is a container (gzip, zip or that of another decoder); others are leaves."""
    fmt = sniff_column(F.col("content"))
    added = [F.substring("content", d.offset + 1, len(d.magic)) == F.lit(d.magic) for d in decoders]
    return blobs.filter(fmt.isin(*[d.name for d in decoders]) | (fmt.isNull() & reduce(Column.__or__, added))).select("path", "content")


def container_records(blobs: DataFrame) -> DataFrame:
    """Zip members of every binder (plain or in one gzip wrapper), plus error records.

    ``record`` is 'member' or 'error'; unreadable containers yield one error
    record with the message and no members.
    """
    from emberlog.sources.arrow_rows import arrow_schema, to_batch
    from emberlog.sources.containers import list_zip, zip_payload

    schema = arrow_schema(LISTING_SCHEMA)

    def decode(batches):
        for batch in batches:
            out = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    z = zip_payload(content)
                    if z is None:
                        continue
                    for m in list_zip(z):
                        out.append(dict(record="member", container=path, **m))
                except Exception as e:
                    out.append(dict(record="error", container=path, error=f"{type(e).__name__}: {e}"))
            if out:
                yield to_batch(out, schema)

    return expandable_blobs(blobs).mapInArrow(decode, LISTING_SCHEMA)


def container_listing(records: DataFrame) -> DataFrame:
    """Member rows of the container records (errors excluded)."""
    return records.filter(F.col("record") == "member").select(
        "container", "id", "name", "size", "compression", "flag", "path"
    )


def quarantine(records: DataFrame, path_col: str) -> DataFrame:
    """Error records: the container path and the error message."""
    return records.filter(F.col("record") == "error").select(F.col(path_col).alias("path"), "error")


def member_path(listing: DataFrame, known_root: str = "N:\\PRJ\\game\\root\\", drive: str = "N:") -> DataFrame:
    """Normalised output path of each binder member, in Spark.

    Names under ``known_root`` go under the install root; other names on the
    drive keep only their base name beside the container; the rest go beside
    the container as stored. Then forward slashes, single slashes, no '.'
    segments, lower case.
    """
    container = F.col("container")
    name = F.col("path")
    install = F.substring_index(container, "/", 1)
    folder = F.when(container.contains("/"), F.regexp_replace(container, "/[^/]*$", "")).otherwise(F.lit(""))
    base = F.substring_index(name, "\\", -1)
    rest = F.substr(name, F.lit(len(known_root) + 1))
    dst = (
        F.when(name.startswith(known_root), F.concat(install, F.lit("/"), rest))
        .when(name.startswith(drive), F.concat(folder, F.lit("/"), base))
        .otherwise(F.concat(folder, F.lit("/"), name))
    )
    dst = F.regexp_replace(dst, r"\\", "/")
    dst = F.regexp_replace(dst, "/{2,}", "/")
    segs = F.filter(F.split(dst, "/"), lambda s: s != ".")
    return listing.select("container", "id", F.lower(F.array_join(segs, "/")).alias("dst_path"))


def expansion_records(blobs: DataFrame, decoders: Sequence[Decoder] = ()) -> DataFrame:
    """Lineage edges of every container blob, expanded to the leaves, plus error records.

    ``record`` is 'edge' or 'error'. A container or member that fails to decode yields an
    error record with its path; the edges of everything around it stay. ``decoders`` adds formats to gzip
    and zip. A task holds one member at a time, and of large ones only a part.
    """
    from emberlog.sources.arrow_rows import BatchWriter, arrow_schema

    schema, decoders = arrow_schema(EDGE_SCHEMA), (*DECODERS, *decoders)

    def decode(batches):
        out = BatchWriter(schema)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for kind, row in expanded(path.as_py(), content.as_py(), decoders):
                    full = out.add(dict(record=kind, top_path=path.as_py(), **row), 1000)
                    if full is not None:
                        yield full
        last = out.flush()
        if last is not None:
            yield last

    return expandable_blobs(blobs, decoders).mapInArrow(decode, EDGE_SCHEMA)


def lineage_edges(records: DataFrame) -> DataFrame:
    """Edge rows of the expansion records (errors excluded)."""
    return records.filter(F.col("record") == "edge").select(
        "parent_hash", "src_path", "src_hash", "dst_path", "dst_hash", "original_path", "size", "method", "fmt"
    )


def lineage_integrity(edges: DataFrame) -> DataFrame:
    """One row: edges, nested edges, nested edges whose source no edge produced, top-level sources.

    Each edge is turned into its two ends, which meet by hash, so the edges are read (and their containers decoded) once.
    """
    nested = F.col("parent_hash").isNotNull()
    end = lambda name, made, used, top: F.struct(F.col(name).alias("hash"), made.alias("made"), used.alias("used"), top.alias("top"))
    ends = edges.select(F.inline(F.array(
        end("dst_hash", F.lit(1), F.lit(0), F.lit(False)), end("src_hash", F.lit(0), nested.cast("int"), ~nested))))
    hashes = ends.groupBy("hash").agg(F.sum("made").alias("made"), F.sum("used").alias("used"), F.max("top").alias("top"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return hashes.agg(
        total("made").alias("edges"), total("used").alias("nested"),
        total(F.when(F.col("made") == 0, F.col("used"))).alias("orphans"), F.count_if("top").cast("long").alias("top_level_sources"))


def effective_format(fmt: Column, dst_path: Column) -> Column:
    """``fmt`` when non-empty, else the text of the path after its last '.' (whole path if none)."""
    return F.coalesce(F.nullif(fmt, F.lit("")), F.substring_index(dst_path, ".", -1))


def format_histogram(edges: DataFrame) -> DataFrame:
    """Edges counted by effective format."""
    return edges.groupBy(effective_format(F.col("fmt"), F.col("dst_path")).alias("fmt")).agg(
        F.count(F.lit(1)).alias("edges")
    )


def format_by_folder(edges: DataFrame, fmt: str) -> DataFrame:
    """For one format (case-insensitive), edges per folder after the install in the source path."""
    eff = F.lower(effective_format(F.col("fmt"), F.col("dst_path")))
    return edges.filter(eff == fmt.lower()).groupBy(F.get(F.split("src_path", "/"), 1).alias("src_folder")).agg(
        F.count(F.lit(1)).alias("edges")
    )


# ---------------------------------------------------------------- browsing


def list_under_prefix(manifest: DataFrame, prefix_segments: Sequence[str], prefix: str) -> DataFrame:
    """Extracted, named files under a directory with their remaining segments."""
    rows = manifest.filter(
        F.col("path").isNotNull() & F.col("on_disk_size").isNotNull() & F.col("path").startswith(prefix)
    )
    segs = F.split(F.regexp_replace("path", "^/", ""), "/")
    return rows.select(
        "path", F.slice(segs, len(prefix_segments) + 1, F.size(segs)).alias("remain_segments")
    ).select(
        "path", "remain_segments",
        F.get("remain_segments", 0).alias("next_segment"),
        (F.size("remain_segments") == 1).alias("is_file"),
    )


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` over the whole frame, without one big task.

    Rows are range-partitioned and kept as a checkpoint, so that counts and
    rows come from the same partitions; each partition's row count gives its
    starting offset (a table of one row per partition), and rows are numbered
    within their own partition. Ties may take either rank.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset")
    )
    local = F.row_number().over(Window.partitionBy("__pid").orderBy(*order))
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + local).cast("long"))
        .drop("__pid", "__offset")
    )


def list_prefix(manifest: DataFrame, prefix_segments: Sequence[str], prefix: str) -> DataFrame:
    """Files under a directory with remaining segments, ranked directories first, then by path."""
    listed = list_under_prefix(manifest, prefix_segments, prefix)
    ranked = global_rank(listed, [F.col("is_file").asc(), F.col("path").asc()])
    return ranked.select("path", "remain_segments", "next_segment", "is_file", "rank")


def directory_rollup(listed: DataFrame) -> DataFrame:
    """Per child of the listed directory: rows below it, direct files, and the last path."""
    return listed.groupBy("next_segment").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("is_file")).cast("long").alias("file_count"),
        F.max_by("path", F.struct("is_file", "path")).alias("path"),
    )


# ---------------------------------------------------------------- incremental rebuilds

MARKER_SCHEMA = "pack string"


def finished_packs(spark, store: str) -> DataFrame:
    """Packs whose manifest write completed (their marker rows exist)."""
    import os

    found = existing_table(spark, os.path.join(store, "_finished"), MARKER_SCHEMA)
    return spark.createDataFrame([], MARKER_SCHEMA) if found is None else found.distinct()


def incremental_manifest(index: DataFrame, dictionary: DataFrame, store: str) -> DataFrame:
    """Build manifests only for packs without a finished one, then return old and new rows.

    Unfinished packs are found with a left-anti join against the marker
    table; their partitions are overwritten dynamically (finished packs are
    never rewritten), and a marker row per pack is appended after the write.
    A second run finds nothing to do and returns the same rows.
    """
    import os

    spark = index.sparkSession
    done = finished_packs(spark, store)
    todo_packs = index.select("pack").distinct().join(done, "pack", "left_anti")
    todo = index.join(todo_packs, "pack", "left_semi")
    if not todo_packs.isEmpty():
        write_manifest(pack_manifest(todo, dictionary), os.path.join(store, "manifest"))
        todo_packs.write.mode("append").parquet(os.path.join(store, "_finished"))
    return spark.read.parquet(os.path.join(store, "manifest")).select(
        "pack", "path", "size", "actual_size", "on_disk_size", "checksum", "path_hash", "offset", "aes_key"
    )


# ---------------------------------------------------------------- byte ranges

RANGE_SCHEMA = "pack string, path string, offset bigint, size bigint, content binary, error string"


MAX_BROADCAST_PACKS = 1_000_000  # pack-to-file rows shipped to every task at most


def open_pack(location: str) -> BinaryIO:
    """A pack's data file, by its path or URI."""
    from emberlog.sources.files import open_store

    store, place = open_store(location)
    return store.open_input_file(place)


def extract_byte_ranges(
    manifest: DataFrame, pack_files: DataFrame, partitions: int | None = None,
    max_broadcast_packs: int = MAX_BROADCAST_PACKS, open_file: Callable[[str], BinaryIO] = open_pack,
) -> DataFrame:
    """Cut each named entry's bytes (offset, padded size) out of its pack data file.

    ``pack_files`` maps each pack to its data file on storage every executor
    can read (one row per pack, broadcast after a size check, else joined by
    a shuffle). Entries are range-partitioned by
    ``(pack, offset)`` and sorted, so each task reads a few packs front to
    back with seeks and no task holds a whole pack. Entries without a path are
    skipped; padding is not trimmed. A range past the end of its file yields
    an error row instead of failing the job.

    ``open_file`` opens a ``data_path`` in a task. Packs that lie elsewhere can be fetched there: a task has one file
    open at a time, and closes it before the next.
    """
    from emberlog.sources.arrow_rows import arrow_schema

    schema = arrow_schema(RANGE_SCHEMA)
    n = partitions or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = manifest.filter(F.col("path").isNotNull()).select("pack", "path", "offset", "size")
    files = pack_files.select("pack", "data_path")
    if files.count() <= max_broadcast_packs:
        files = F.broadcast(files)
    jobs = named.join(files, "pack")
    ordered = jobs.repartitionByRange(n, "pack", "offset").sortWithinPartitions("pack", "offset")

    from emberlog.sources.arrow_rows import BatchWriter

    def read(batches):
        f = opened = None
        out = BatchWriter(schema)
        try:
            for batch in batches:
                cols = [batch.column(c).to_pylist() for c in ("pack", "path", "offset", "size", "data_path")]
                for pack, path, offset, size, data_path in zip(*cols):
                    try:
                        if f is None or data_path != opened:
                            if f is not None:
                                f.close()
                            f = None
                            f, opened = open_file(data_path), data_path
                        f.seek(offset)
                        data = f.read(size)
                        if len(data) != size:
                            raise EOFError(f"range {offset}+{size} past the end of {data_path}")
                        full = out.add(dict(pack=pack, path=path, offset=offset, size=size, content=data), len(data))
                    except Exception as e:
                        full = out.add(dict(pack=pack, path=path, offset=offset, size=size,
                                            error=f"{type(e).__name__}: {e}"))
                    if full is not None:
                        yield full
            last = out.flush()
            if last is not None:
                yield last
        finally:
            if f is not None:
                f.close()

    return ordered.mapInArrow(read, RANGE_SCHEMA)


LEAF_SCHEMA = "path string, hash string, content binary"


def expanded_leaves(blobs: DataFrame, decoders: Sequence[Decoder] = ()) -> DataFrame:
    """Payloads of the leaves of every container (path, hash, bytes), for further work in Spark.

    What can't be read gives no leaves here; its errors are in :func:`expansion_records`. A row holds a whole
    file; ``emberlog.operators.unpack.unpack_files`` writes files of any size.
    """
    from emberlog.sources.arrow_rows import BatchWriter, arrow_schema

    schema, decoders = arrow_schema(LEAF_SCHEMA), (*DECODERS, *decoders)

    def decode(batches):
        out = BatchWriter(schema)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for kind, row in expanded(path.as_py(), content.as_py(), decoders, lambda _, leaf: {"content": leaf.open().read()}):
                    full = out.add(row, len(row["content"])) if kind == "leaf" else None
                    if full is not None:
                        yield full
        last = out.flush()
        if last is not None:
            yield last

    return expandable_blobs(blobs, decoders).mapInArrow(decode, LEAF_SCHEMA)


def list_folder(spark, folder: str, grouped_folders: Sequence[str] = ("map", "asset")) -> DataFrame:
    """Files under ``folder/<install>/...`` as ``(install, rel_path, unit, size)``, contents not read.

    Uses the binary-file source with recursive lookup and selects only the
    path and length, so no file body is loaded. Like that source, it skips
    empty files and names starting with '_' or '.'.
    """
    import os

    base = os.path.abspath(folder).rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    local = F.regexp_replace(F.col("path"), "^file:", "")
    rel_all = F.substr(local, F.lit(len(base) + 1))
    install = F.substring_index(rel_all, "/", 1)
    rel = F.substr(rel_all, F.length(install) + F.lit(2))
    return files.select(install.alias("install"), rel.alias("rel_path"), F.col("length").alias("size")).withColumn(
        "unit", _unit(F.col("rel_path"), grouped_folders)
    ).select("install", "rel_path", "unit", "size")


LONGEST_FOLDER = 240  # bytes of an encoded install or unit that a folder is named after; longer ones are shortened
EDGE_COLUMNS = ["parent_hash", "src_path", "src_hash", "dst_path", "dst_hash", "original_path", "size", "method", "fmt"]


def incremental_expansion(blobs: DataFrame, store: str) -> DataFrame:
    """Expand only the work units without finished lineage, then return all edges.

    Units come from the file tree (install and unit, as :func:`scan_file_tree`
    defines them). Unfinished units are found with a left-anti join against
    the marker table; their edges are written as Parquet partitioned by install
    and unit with dynamic overwrite (finished units are never rewritten),
    errors go to a quarantine table, and each unit is marked finished after
    its write. A rerun with no new units processes nothing and returns the
    same edges. ``rebuilt`` marks the edges of units expanded in this run.
    Long names, such as that of a file that is its own unit, are shortened to
    their start and a hash, since each is also the name of a folder.
    """
    import os

    spark = blobs.sparkSession

    def folder(name: Column) -> Column:
        short = F.concat(F.substring(name, 1, 20), F.lit("~"), F.sha2(name, 256))
        return F.when(F.length(F.url_encode(name)) > LONGEST_FOLDER, short).otherwise(name)

    def with_unit(df: DataFrame, path_col: str) -> DataFrame:
        install = F.substring_index(F.col(path_col), "/", 1)
        rel = F.substr(F.col(path_col), F.length(install) + F.lit(2))
        return df.withColumn("install", folder(install)).withColumn("unit", folder(_unit(rel, ("map", "asset"))))

    keyed = with_unit(blobs, "path")
    markers = os.path.join(store, "_finished")
    done = existing_table(spark, markers, "install string, unit string")
    if done is None:
        done = spark.createDataFrame([], "install string, unit string")
    todo_units = cut_lineage(keyed.select("install", "unit").distinct().join(done, ["install", "unit"], "left_anti"))
    if not todo_units.isEmpty():
        todo = keyed.join(todo_units, ["install", "unit"], "left_semi").select("path", "content")
        records = with_unit(expansion_records(todo), "top_path")
        (
            records.filter(F.col("record") == "edge").select(*EDGE_COLUMNS, "install", "unit")
            .hint("rebalance", "install", "unit")  # few files per unit, and large units in several tasks
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("install", "unit").parquet(os.path.join(store, "edges"))
        )
        quarantine(records, "src_path").write.mode("append").parquet(os.path.join(store, "errors"))
        todo_units.write.mode("append").parquet(markers)
    edges = existing_table(spark, os.path.join(store, "edges"), f"{EDGE_SCHEMA}, install string, unit string")
    if edges is None:  # no unit has edges yet
        return spark.createDataFrame([], EDGE_SCHEMA).select(*EDGE_COLUMNS, F.lit(False).alias("rebuilt"))
    fresh = todo_units.withColumn("fresh", F.lit(True))
    same = edges["install"].eqNullSafe(fresh["install"]) & edges["unit"].eqNullSafe(fresh["unit"])
    return edges.join(fresh, same, "left").select(*EDGE_COLUMNS, F.coalesce("fresh", F.lit(False)).alias("rebuilt"))
