"""Binary parameter tables decoded by versioned field definitions.

A parameter file holds fixed-width little-endian records. Its definition is
found by name rules; the fields valid at the file's version give the byte
layout. Decoding is pure Spark: byte slices, hex, base conversion and IEEE-754
arithmetic, so no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emberlog.session import cut_lineage
from emberlog.sources.record_tables import write_record_tables

INT_TYPES = {"s8": (1, True), "u8": (1, False), "s16": (2, True), "u16": (2, False),
             "s32": (4, True), "u32": (4, False)}  # integer field types: (bytes, signed)
FLOAT_TYPE = "f32"
RAW_TYPE = "dummy8"  # raw bytes, published as upper-case hex


def definitions(defs: DataFrame) -> DataFrame:
    """Field definitions with copies removed (a definition and position identify a field)."""
    return defs.dropDuplicates(["definition", "position"])


def resolve_schema_name(records: DataFrame, defs: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Definition of each table name: itself, minus 'Param', plus 'Param', minus its last '_' part.

    The first rule naming an existing definition wins; an optional override
    table (table name to definition) is tried after the rules; no match gives
    null (the table is skipped by decoding).
    """
    names = records.select("table_name").distinct()
    t = F.col("table_name")
    rules = [
        t,
        F.when(t.endswith("Param"), F.regexp_replace(t, "Param$", "")),
        F.concat(t, F.lit("Param")),
        F.when(t.contains("_"), F.regexp_replace(t, "_[^_]*$", "")),
    ]
    if overrides:
        lookup = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
        rules.append(F.try_element_at(lookup, t))
    cands = F.array(*rules)
    known = defs.select(F.col("definition").alias("cand")).distinct()
    tried = names.select("table_name", F.posexplode(cands).alias("pos", "cand")).filter(F.col("cand").isNotNull())
    hits = tried.join(known, "cand").groupBy("table_name").agg(F.min_by("cand", "pos").alias("definition"))
    return names.join(hits, "table_name", "left")


def schema_at_version(records: DataFrame, defs: DataFrame) -> DataFrame:
    """Fields valid at each table file's version, in position order, with byte offsets.

    Valid: ``first_version <= v`` and (``removed_version = 0`` or
    ``v < removed_version``); version 0 stands for the greatest version any
    field of the definition mentions.
    """
    d = definitions(defs)
    files = records.select("table_name", "version").distinct()
    resolved = resolve_schema_name(records, defs).filter(F.col("definition").isNotNull())
    latest = d.groupBy("definition").agg(
        F.max(F.greatest("first_version", "removed_version")).alias("__latest")
    )
    f = files.join(resolved, "table_name").join(latest, "definition")
    v = F.when(F.col("version") == 0, F.col("__latest")).otherwise(F.col("version"))
    fields = f.join(d, "definition").filter(
        (F.col("first_version") <= v) & ((F.col("removed_version") == 0) | (v < F.col("removed_version")))
    )
    w = Window.partitionBy("table_name", "version").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return fields.select(
        "table_name", "version", "definition", "position", "name", "type", "width",
        F.coalesce(F.sum("width").over(w), F.lit(0)).cast("long").alias("byte_offset"),
    )


def _le_unsigned(raw: Column, width: Column) -> Column:
    """Unsigned little-endian integer of ``raw`` bytes (reversed hex, base 16 to 10)."""
    h = F.hex(raw)
    pairs = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.substring(h, i * 2 + 1, 2))
    return F.conv(F.array_join(F.reverse(pairs), ""), 16, 10).cast("long")


def _signed(u: Column, width: Column) -> Column:
    half = F.pow(F.lit(2.0), width * 8 - 1).cast("long")
    return F.when(u >= half, u - half * 2).otherwise(u)


def _f32(bits: Column) -> Column:
    """IEEE-754 single precision value of a 32-bit pattern, as a double."""
    sign = F.when(bits >= F.lit(1 << 31), F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.pmod(F.floor(bits / F.lit(1 << 23)), F.lit(256)).cast("int")
    mant = F.pmod(bits, F.lit(1 << 23)).cast("double")
    normal = (F.lit(1.0) + mant / F.lit(float(1 << 23))) * F.pow(F.lit(2.0), exp - F.lit(127))
    sub = mant * F.pow(F.lit(2.0), F.lit(-149.0))
    special = F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return sign * F.when(exp == 0, sub).when(exp == 255, special).otherwise(normal)


def decode_params(records: DataFrame, defs: DataFrame) -> DataFrame:
    """One row per record and valid field with its typed value.

    Records of tables without a definition are skipped; records shorter than
    their layout give no rows (see :func:`short_records`). ``row_name`` is null
    for every row of a table file whose row names are all null or empty.
    """
    return decoded_records(records, defs).select("table_name", "version", "id", "row_name", F.inline("fields")).withColumnRenamed(
        "name", "field")


def short_records(records: DataFrame, defs: DataFrame) -> DataFrame:
    """Records shorter than their table's layout (the quarantine of the decoder)."""
    schema = schema_at_version(records, defs)
    sizes = schema.groupBy("table_name", "version").agg(F.sum("width").cast("long").alias("layout_bytes"))
    return records.join(sizes, ["table_name", "version"]).filter(F.octet_length("data") < F.col("layout_bytes")).select(
        "table_name", "version", "id", F.octet_length("data").alias("record_bytes"), "layout_bytes"
    )


def skipped_tables(records: DataFrame, defs: DataFrame) -> DataFrame:
    """Table names with no definition; their records are not decoded."""
    return resolve_schema_name(records, defs).filter(F.col("definition").isNull()).select("table_name")


def decoded_records(records: DataFrame, defs: DataFrame, named: str | None = None) -> DataFrame:
    """One row per record with its ``fields`` in position order: name, integer, float and hex value, two of them null.

    Each file's layout is attached to its records, which are decoded in place. Records of tables without a definition
    and records shorter than their layout are left out. ``row_name`` is null where it is blank throughout the file; ``named``
    adds a column of that name that says whether it isn't. The list of files is computed at once and kept.
    """
    files = cut_lineage(records.groupBy("table_name", "version").agg(F.max(F.coalesce("row_name", F.lit("")) != "").alias("named")))
    known = files.join(resolve_schema_name(files, defs).where("definition is not null").select("table_name"), "table_name")
    layout = schema_at_version(files, defs).groupBy("table_name", "version").agg(
        F.sort_array(F.collect_list(F.struct("position", "name", "type", "width", "byte_offset"))).alias("layout"),
        F.sum("width").alias("size"))
    rows = records.join(known.join(layout, ["table_name", "version"], "left"), ["table_name", "version"])
    rows = rows.where(F.octet_length("data") >= F.coalesce("size", F.lit(0)))
    signed = [name for name, (_, is_signed) in INT_TYPES.items() if is_signed]

    def value(f: Column) -> Column:
        raw = F.substring(F.col("data"), f["byte_offset"].cast("int") + 1, f["width"])
        number, is_int, is_float = _le_unsigned(raw, f["width"]), f["type"].isin(*INT_TYPES), f["type"] == FLOAT_TYPE
        return F.struct(
            f["name"].alias("name"),
            F.when(is_int, F.when(f["type"].isin(*signed), _signed(number, f["width"])).otherwise(number)).alias("int_value"),
            F.when(is_float, _f32(number)).alias("float_value"), F.when(~is_int & ~is_float, F.hex(raw)).alias("hex_value"))

    fields = F.transform(F.coalesce("layout", F.array().cast(layout.schema["layout"].dataType)), value)
    return rows.select("table_name", "version", "id", F.when(F.col("named"), F.col("row_name")).alias("row_name"), fields.alias("fields"),
                       *([F.col("named").alias(named)] if named else []))


def write_param_tables(records: DataFrame, defs: DataFrame, out_dir: str) -> DataFrame:
    """Publish one table per parameter file, with id, row_name and a typed column per field; returns all records.

    All records are decoded once into ``<out_dir>/records``, partitioned by file, which must not exist yet. One more job then
    writes every file's table, as Parquet in ``<table>-<version>`` and as CSV, quoted only where needed, in
    ``<table>-<version>.csv``. ``row_name`` is dropped where it is blank throughout. A field whose name is taken, case aside,
    gets its position added.
    """
    path = f"{out_dir}/records"
    decoded = decoded_records(records, defs, named="named")
    decoded.select("*", F.col("table_name").alias("file"), F.col("version").alias("file_version")).write.partitionBy(
        "file", "file_version").parquet(path)
    stored = records.sparkSession.read.schema(decoded.schema).parquet(path)

    def write(batches):
        from pyspark import TaskContext

        yield from write_record_tables(batches, out_dir, TaskContext.get().partitionId())

    stored.mapInArrow(write, "path string, n_rows bigint").write.format("noop").mode("overwrite").save()
    return stored.drop("named")
