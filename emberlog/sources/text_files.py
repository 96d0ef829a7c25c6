"""Message JSON files, catalog CSV files and JSON bundles: readers and writers."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlog.sources.files import sink_blobs

MESSAGE_SCHEMA = "array<struct<id:bigint,text:string>>"


# ---------------------------------------------------------------- message JSON


def message_documents(entries: DataFrame) -> DataFrame:
    """One JSON array document per message file, entries in position order.

    ``{"id": .., "text": ..}`` objects with null texts written as null and
    non-ASCII characters as themselves. One group per file.
    """
    obj = F.to_json(F.struct("id", "text"), {"ignoreNullFields": "false"})
    return entries.groupBy("path").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sort_array(F.collect_list(F.struct("position", obj.alias("o")))).alias("objs"),
    ).select(
        "path", "entries",
        F.concat(F.lit("["), F.array_join(F.transform("objs", lambda x: x["o"]), ","), F.lit("]")).alias("document"),
    )


def sink_message_json(entries: DataFrame, root: str) -> DataFrame:
    """Write each message file's document to its path under ``root``; returns write statuses."""
    docs = message_documents(entries).select("path", F.encode("document", "UTF-8").alias("content"))
    return sink_blobs(docs, root)


def scan_message_json(spark: SparkSession, root: str, pattern: str = "msg/*/*.json") -> DataFrame:
    """Read message files back: one row per array element with lang, file and position.

    Each file is read whole (one row per file) and parsed with a fixed schema,
    so ``text`` is a string column even when every text in a file is null.
    """
    raw = spark.read.option("wholetext", True).text(os.path.join(root, pattern)).select(
        F.col("_metadata.file_path").alias("__file"), "value"
    )
    rel = F.regexp_extract("__file", r"(msg/[^/]+/[^/]+\.json)$", 1)
    parsed = raw.select(rel.alias("path"), F.posexplode(F.from_json("value", MESSAGE_SCHEMA)).alias("position", "e"))
    parts = F.split("path", "/")
    return parsed.select(
        "path",
        F.get(parts, 1).alias("lang"),
        F.regexp_replace(F.get(parts, 2), r"\.json$", "").alias("file"),
        F.col("position").cast("int").alias("position"),
        F.col("e.id").alias("id"),
        F.col("e.text").alias("text"),
    )


# ---------------------------------------------------------------- CSV


def _csv_field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return F.coalesce(c.cast("string"), F.lit(""))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.coalesce(c.cast("string"), F.lit(""))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(c.cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(quoted, F.lit(""))


def csv_records(df: DataFrame) -> DataFrame:
    """CSV records ``(is_header, line)`` with every non-numeric value quoted.

    Strings are double-quoted with inner quotes doubled (line breaks stay
    inside the quotes); numbers are plain; null is an empty unquoted field,
    so it reads back as null while '' reads back as ''.
    """
    spark = df.sparkSession
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)
    rows = df.select(
        F.lit(False).alias("is_header"),
        F.concat_ws(",", *[_csv_field(F.col(f.name), f.dataType) for f in df.schema.fields]).alias("line"),
    )
    head = spark.createDataFrame([(True, header)], "is_header boolean, line string")
    return head.unionByName(rows)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as CSV files under ``path``, each beginning with the header record.

    Lines are formatted in Spark; each output partition gets the header as
    its first line, so every file is a complete CSV table. ``files`` sets the
    number of output files (default: one per partition).
    """
    import pandas as pd

    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)
    body = csv_records(df).filter(~F.col("is_header")).select("line")
    if files:
        body = body.repartition(files)

    def with_header(batches):
        first = True
        for batch in batches:
            if first and len(batch):
                batch = pd.concat([pd.DataFrame({"line": [header]}), batch], ignore_index=True)
                first = False
            yield batch
        if first:
            yield pd.DataFrame({"line": [header]})

    body.mapInPandas(with_header, "line string").write.mode("overwrite").option("lineSep", "\n").text(path)


EMPTY_MARK = "\u0000empty\u0000"  # stands for a quoted empty field while parsing


def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Read CSV files with a header and an explicit schema (no inference) as one table.

    Quoted fields may hold commas, doubled quotes and line breaks. An empty
    unquoted field reads as null and a quoted ``""`` as '' (the parser marks
    quoted empties, and string columns turn the mark back into '').
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(paths)
    )
    out = [
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*out)


# ---------------------------------------------------------------- JSON bundles

BUNDLE_SCHEMA = (
    "count bigint, data array<map<string,string>>, "
    "text map<string,map<string,map<string,string>>>"
)
DATA_ALIASES = {
    # Published data field: the names it may appear under in a bundle.
    "type": ("type", "wep_type", "goods_type"),
    "path": ("path", "icon_path"),
}


def read_bundle_documents(spark: SparkSession, path: str) -> DataFrame:
    """Parsed bundle documents (one per line of the bundle's JSON files)."""
    return spark.read.text(path).select(F.from_json("value", BUNDLE_SCHEMA).alias("b")).select("b.*")


def bundle_texts(docs: DataFrame, catalog: str) -> DataFrame:
    """Text entries ``(catalog, lang, field, key, text)``; object keys become longs."""
    langs = docs.select(F.explode("text").alias("lang", "fields"))
    fields = langs.select("lang", F.explode("fields").alias("field", "m"))
    return fields.select(
        F.lit(catalog).alias("catalog"), "lang", "field", F.explode("m").alias("key", "text")
    ).select("catalog", "lang", "field", F.col("key").cast("long").alias("key"), "text")


def bundle_data(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Typed data rows; ``columns`` maps each field to a Spark type. Aliased names are accepted."""
    rows = docs.select(F.explode("data").alias("m"))
    out = []
    for name, dtype in columns.items():
        names = DATA_ALIASES.get(name, (name,))
        out.append(F.coalesce(*[F.col("m")[n] for n in names]).cast(dtype).alias(name))
    return rows.select(*out)


def bundle_counts(docs: DataFrame) -> DataFrame:
    """Declared count against the number of data rows, per bundle document."""
    return docs.select(F.col("count"), F.size("data").cast("long").alias("data_rows"))
