"""Unpacking to files: archive entries cut from their packs' data, container leaves, and icons converted to PNG."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.operators.archives import expandable_blobs
from emberlog.operators.assets import ICON_SOURCE, ICON_TARGET, icon_number, _templated
from emberlog.session import cut_lineage
from emberlog.sources.containers import DECODERS, Decoder, Payload, expanded
from emberlog.sources.files import FileSink, sink_blobs

ENTRY = ["pack", "file_offset", "padded_size"]
PIECE_BYTES = 4096  # usual size of the pieces that pack data comes in


def leaves_root(path: Column) -> Column:
    """Whether a relative path would leave its root: it is absolute or has a '..' segment."""
    return path.startswith("/") | F.array_contains(F.split(path, "/"), "..")


def entry_contents(entries: DataFrame, pieces: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``content`` of each distinct entry (pack, file_offset, padded_size), null if any of its bytes is missing.

    Entries and pieces meet in the bins of ``piece_bytes`` that they cover, by an equi-join; a pair that shares several
    bins is taken in the first. Pieces may have any size, and repeated ones count once.
    """
    def with_bins(df: DataFrame, start: str, size: Column) -> DataFrame:
        first = F.floor(F.col(start) / piece_bytes)
        return df.withColumn(f"{start}_bin", first).withColumn(
            "bin", F.explode(F.sequence(first, F.floor((F.col(start) + size - 1) / piece_bytes))))

    wanted = entries.select(*ENTRY).distinct()
    asked = with_bins(wanted.where("padded_size > 0"), "file_offset", F.col("padded_size"))
    stored = with_bins(pieces.select("pack", "piece_offset", "content").where(F.octet_length("content") > 0), "piece_offset",
                       F.octet_length("content"))
    start = F.greatest("file_offset", "piece_offset")
    stop = F.least(F.col("file_offset") + F.col("padded_size"), F.col("piece_offset") + F.octet_length("content"))
    met = asked.join(stored, ["pack", "bin"]).where((F.col("bin") == F.greatest("file_offset_bin", "piece_offset_bin")) & (stop > start))
    part = F.substring("content", (start - F.col("piece_offset") + 1).cast("int"), (stop - start).cast("int"))
    parts = met.select(*ENTRY, start.alias("at"), part.alias("bytes")).groupBy(*ENTRY).agg(
        F.sort_array(F.collect_set(F.struct("at", "bytes"))).alias("parts"))
    joined = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["bytes"])), ""))
    return wanted.join(parts, ENTRY, "left").select(*ENTRY, joined.alias("content")).select(
        *ENTRY, F.when(F.col("padded_size") == 0, F.lit(b"")).when(F.octet_length("content") == F.col("padded_size"), F.col("content"))
        .alias("content"))


def unpack_archives(entries: DataFrame, pieces: DataFrame, dictionary: DataFrame, out_root: str) -> DataFrame:
    """Write each named entry's bytes to ``<install>/<path>`` under ``out_root`` and report every entry.

    ``status`` is 'unnamed' (no path for the hash), 'rejected' (the path has a '..' segment), 'failed' (bytes are missing or
    couldn't be written), 'written', or 'skipped' where another entry, first in order of pack and offset, or an earlier run has
    written the file. Padding is kept. Size and hash are those of the file.
    """
    order = F.struct(*ENTRY)
    install = F.substring_index("pack", "/", 1)
    named = entries.select("name_hash", *ENTRY).join(dictionary.select("name_hash", "path"), "name_hash", "left")
    named = named.withColumn("target", F.regexp_replace(F.concat(install, F.lit("/"), F.col("path")), "/+", "/"))
    unsafe = F.array_contains(F.split("path", "/"), "..")
    usable = named.where(F.col("path").isNotNull() & ~unsafe)
    contents = cut_lineage(entry_contents(usable, pieces).where("content is not null"))
    firsts = usable.join(contents.select(*ENTRY), ENTRY).groupBy("target").agg(F.min(order).alias("first"))
    files = firsts.select("target", "first.*").join(contents, ENTRY)
    log = cut_lineage(sink_blobs(files, out_root, "target").withColumnRenamed("path", "target"))
    done = log.join(files.select("target", order.alias("first"), F.sha2("content", 256).alias("sha256")), "target")

    # Copies of the first entry are equal in all columns; one of them stands for the write.
    copy = F.row_number().over(Window.partitionBy("name_hash", *ENTRY).orderBy("path"))
    judged = named.withColumn("copy", copy).join(done, "target", "left")
    status = (F.when(F.col("path").isNull(), "unnamed").when(unsafe, "rejected")
              .when(F.col("first").isNull() | (order < F.col("first")) | (F.col("status") == "failed"), "failed")
              .when((order == F.col("first")) & (F.col("copy") == 1), F.col("status")).otherwise("skipped"))
    there = lambda c: F.when(F.col("result").isin("written", "skipped"), F.col(c)).alias(c)
    return judged.withColumn("result", status).select(
        "pack", "name_hash", "file_offset", "path", "target", F.col("result").alias("status"), there("on_disk_size"), there("sha256"))


STAGED_SCHEMA = "path string, dst_hash string, size bigint, sha256 string, partial string, error string"


def stage_leaves(blobs: DataFrame, sink: FileSink, decoders: Sequence[Decoder] = ()) -> DataFrame:
    """Write every plain file inside the containers to a name of its own in the sink's folder for this run.

    Files go from their container to the disk as streams, so they can be larger than a task's memory or a row. A file whose path
    would leave the root isn't written. Errors of writing are in ``error``; what can't be read gives no row.
    """
    import hashlib

    from emberlog.sources.arrow_rows import BatchWriter, arrow_schema

    schema, decoders = arrow_schema(STAGED_SCHEMA), (*DECODERS, *decoders)

    class Hashed:
        """A stream that hashes what is read from it."""

        def __init__(self, stream):
            self.stream, self.digest = stream, hashlib.sha256()

        def read(self, size: int = -1) -> bytes:
            part = self.stream.read(size)
            self.digest.update(part)
            return part

    def keep(path: str, leaf: Payload) -> dict:
        stream, partial, error = Hashed(leaf.open()), None, None
        if path.startswith("/") or ".." in path.split("/"):
            while stream.read(1 << 20):
                pass
        else:
            partial, _, error = sink.stage(stream)
        return {"size": leaf.size, "sha256": stream.digest.hexdigest(), "partial": partial, "error": error}

    def write(batches):
        out = BatchWriter(schema)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for kind, row in expanded(path.as_py(), content.as_py(), decoders, keep):
                    full = out.add({"dst_hash": row.pop("hash"), **row}, 1000) if kind == "leaf" else None
                    if full is not None:
                        yield full
        last = out.flush()
        if last is not None:
            yield last

    return expandable_blobs(blobs, decoders).mapInArrow(write, STAGED_SCHEMA)


def unpack_files(blobs: DataFrame, out_root: str, decoders: Sequence[Decoder] = ()) -> DataFrame:
    """Expand all containers and write every plain file in them to its path under ``out_root``.

    Of several files with one path, that with the smallest hash of its lineage is 'written' and the others are a 'conflict'.
    Paths that would leave the root are 'rejected'. ``decoders`` adds formats to gzip and zip. All files are first written to a
    folder of this run below the root, and then those chosen are renamed, so their contents never pass through a shuffle.
    """
    from emberlog.sources.arrow_rows import arrow_schema, to_batch

    sink = FileSink(out_root)
    leaves = cut_lineage(stage_leaves(blobs, sink, decoders))
    staged = leaves.where("partial is not null and error is null")
    firsts = staged.groupBy("path").agg(F.min(F.struct("dst_hash", "partial")).alias("f")).select("path", "f.partial")
    kind = "partial string, result string"

    def publish(batches):
        for batch in batches:
            rows = [{"partial": p, "result": sink.publish(path, p)[0]} for path, p in zip(*(batch.column(c).to_pylist() for c in ("path", "partial")))]
            yield to_batch(rows, arrow_schema(kind))

    log = cut_lineage(firsts.mapInArrow(publish, kind))
    sink.finish()
    status = F.when(leaves_root(F.col("path")), "rejected").when(F.col("error").isNotNull(), "failed").otherwise(F.coalesce("result", F.lit("conflict")))
    return leaves.join(log, "partial", "left").select("path", "dst_hash", "size", "sha256", status.alias("status"))


CONVERSION_SCHEMA = "path string, status string, width int, height int, pixels_sha256 string, error string"


def convert_textures(textures: DataFrame, out_root: str, blocks: bool = False) -> DataFrame:
    """Write each texture (``path``, ``content``) as a PNG file to its path under ``out_root``, and log it.

    Missing or unreadable textures are 'failed', with the error. Block-compressed ones are converted only with ``blocks``.
    The log is saved, so nothing is written again when it is read.
    """
    import hashlib

    from emberlog.sources.arrow_rows import arrow_schema, to_batch
    from emberlog.sources.images import dds_to_rgba, png_bytes

    schema, sink = arrow_schema(CONVERSION_SCHEMA), FileSink(out_root)

    def convert(batches):
        for batch in batches:
            out = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                row = {"path": path}
                try:
                    if not content.is_valid:
                        raise FileNotFoundError("no source texture")
                    width, height, rgba = dds_to_rgba(content.as_py(), blocks)
                    row["status"], _, row["error"] = sink.write(path, png_bytes(width, height, rgba))
                    if row["error"] is None:
                        row |= {"width": width, "height": height, "pixels_sha256": hashlib.sha256(rgba.tobytes()).hexdigest()}
                except Exception as e:
                    row |= {"status": "failed", "error": f"{type(e).__name__}: {e}"}
                out.append(row)
            if out:
                yield to_batch(out, schema)

    return cut_lineage(textures.select("path", "content").mapInArrow(convert, CONVERSION_SCHEMA))


def convert_all_icons(icon_ids: DataFrame, blobs: DataFrame, textures: DataFrame, out_root: str) -> DataFrame:
    """Convert the icons of every install that has textures to PNG files under ``out_root``, with one log row per icon.

    Icons that the install already holds are 'skipped'. Missing, unreadable and block-compressed textures are 'failed', with the error.
    """
    installs = textures.select(F.substring_index("path", "/", 1).alias("install")).distinct()
    ids = icon_ids.select("icon_id").dropna().distinct().agg(F.collect_list("icon_id").alias("ids"))  # one game's icons
    icons = installs.withColumn("ids", ids.scalar()).select("install", F.explode("ids").alias("icon_id"))
    place = lambda template: F.concat("install", _templated(template, icon_number(F.col("icon_id")), "/"))
    icons = icons.select("install", "icon_id", place(ICON_TARGET).alias("path"), place(ICON_SOURCE).alias("source"))
    todo = icons.join(blobs.select("path"), "path", "left_anti")
    log = convert_textures(todo.join(textures.select(F.col("path").alias("source"), "content"), "source", "left"), out_root)
    return icons.join(log, "path", "left").select(
        "install", "icon_id", "path", F.coalesce("status", F.lit("skipped")).alias("status"), "width", "height", "pixels_sha256", "error")
