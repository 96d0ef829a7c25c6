"""Multilingual message tables, name lists and text search.

Message files live at ``msg/<lang>/<stem>.json``; a stem ending in ``_dlcNN``
is an add-on part of the table named by the rest of the stem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog import LANGS


def message_path_parts(path: Column) -> tuple[Column, Column, Column, Column]:
    """(lang, file stem, tag, dlc) of a ``msg/<lang>/<stem>.json`` path."""
    parts = F.split(path, "/")
    lang = F.get(parts, 1)
    stem = F.regexp_replace(F.get(parts, 2), r"\.json$", "")
    last = F.substring_index(stem, "_", -1)
    dlc = F.when(last.startswith("dlc"), last)
    suffix = F.concat(F.lit("_"), dlc)
    tag = F.when(
        dlc.isNotNull() & stem.endswith(suffix),
        F.substring(stem, F.lit(1), F.length(stem) - F.length(suffix)),
    ).otherwise(stem)
    return lang, stem, tag, dlc


def message_rows(entries: DataFrame) -> DataFrame:
    """Flat message entries with lang, tag and dlc split from their path."""
    lang, stem, tag, dlc = message_path_parts(F.col("path"))
    return entries.select(
        lang.alias("lang"), tag.alias("tag"), dlc.alias("dlc"), "id", "position", "text"
    )


def message_table(
    entries: DataFrame, langs: Sequence[str] = LANGS, keep_positions: bool = False
) -> DataFrame:
    """Align the languages of every message table by ``(tag, dlc, id)``.

    For each key found in any language, the rows are the cross product of that
    key's entries per language; a language without the key contributes one
    null. Base and add-on parts stay separate rows and nothing is deduplicated.
    With ``keep_positions`` each language also carries ``pos_<lang>``, the
    entry's index in its file (used to order "last row wins" steps).
    """
    rows = message_rows(entries).withColumn("dlc_key", F.coalesce("dlc", F.lit("")))
    keys = ["tag", "dlc_key", "id"]
    joined = None
    for lang in langs:
        side = rows.filter(F.col("lang") == lang).select(
            *keys, F.col("text").alias(f"text_{lang}"), F.col("position").alias(f"pos_{lang}")
        )
        joined = side if joined is None else joined.join(side, keys, "full")
    out = [
        "tag",
        F.when(F.col("dlc_key") != "", F.col("dlc_key")).alias("dlc"),
        "id",
        *[f"text_{lang}" for lang in langs],
    ]
    if keep_positions:
        out += [f"pos_{lang}" for lang in langs]
    return joined.select(*out)


def write_message_table(table: DataFrame, path: str) -> None:
    """Write the wide text table as Parquet partitioned by tag."""
    table.write.mode("overwrite").partitionBy("tag").parquet(path)


def missing_translations(entries: DataFrame, langs: Sequence[str] = LANGS) -> DataFrame:
    """Message ids lacking non-null text in some language, per table and part.

    ``missing`` lists the absent languages in ascending order; empty strings
    count as text. One partial-aggregated shuffle on the key.
    """
    rows = message_rows(entries)
    have = F.collect_set(F.when(F.col("text").isNotNull(), F.col("lang")))
    wanted = F.array(*[F.lit(lang) for lang in sorted(langs)])
    grouped = rows.groupBy("tag", "dlc", "id").agg(have.alias("have"))
    return (
        grouped.select("tag", "dlc", "id", F.array_except(wanted, F.col("have")).alias("missing"))
        .filter(F.size("missing") > 0)
    )


def search_messages(table: DataFrame, pattern: str, langs: Sequence[str] = LANGS) -> DataFrame:
    """Rows of the wide text table whose text in any language matches ``pattern``."""
    cond = None
    for lang in langs:
        c = F.coalesce(F.col(f"text_{lang}").rlike(pattern), F.lit(False))
        cond = c if cond is None else (cond | c)
    return table.filter(cond)


def lookup_message_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the wide text table whose id is among ``ids`` (the integer form of a search), each once."""
    return table.join(ids.select("id"), "id", "left_semi").select(*table.columns)


def scan_name_list(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``<id> <name>`` lines; returns ``(parsed, rejects)``.

    The id is the text before the first space: an optional '-' and decimal
    digits that fit a 64-bit integer. The name is the rest with trailing line
    feeds removed. Lines without a space or with a bad id are rejected.
    """
    pos = F.instr("line", " ")
    head = F.when(pos > 0, F.substring("line", F.lit(1), pos - F.lit(1)))
    parsed_id = F.when(head.rlike(r"^-?[0-9]+$"), head.try_cast("bigint"))
    name = F.regexp_replace(F.substr("line", pos + F.lit(1)), r"\n+$", "")
    staged = lines.select("list_name", "line_no", "line", parsed_id.alias("id"), name.alias("name"))
    parsed = staged.filter(F.col("id").isNotNull()).select("list_name", "line_no", "id", "name")
    rejects = staged.filter(F.col("id").isNull()).select("list_name", "line_no", "line")
    return parsed, rejects


def row_name_index(names: DataFrame) -> DataFrame:
    """One name per ``(list_name, id)``: the line with the smallest line number."""
    return names.groupBy("list_name", "id").agg(
        F.min_by("name", "line_no").alias("row_name")
    )


def attach_row_names(params: DataFrame, names: DataFrame, param_col: str = "param") -> DataFrame:
    """Add ``row_name`` to parameter rows from the name list named like the table.

    The list is first reduced to one name per id, so a single left join never
    multiplies rows: the output has exactly the input's row count.
    """
    index = row_name_index(names)
    return params.join(
        index,
        (params[param_col] == index["list_name"]) & (params["id"] == index["id"]),
        "left",
    ).select(params["*"], index["row_name"])


def localize_join(
    rows: DataFrame,
    table: DataFrame,
    tag: str,
    key: str,
    prefix: str,
    langs: Sequence[str] = LANGS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Left-join one message tag on ``rows[key]``, renaming ``text_*`` to ``<prefix>_*``.

    Every part (base and add-ons) joins; repeated ids multiply rows. ``extra``
    names further message columns to carry, renamed with the prefix too.
    """
    msgs = table.filter(F.col("tag") == tag).select(
        F.col("id").alias(f"__{prefix}_id"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in extra],
        *[F.col(f"text_{lang}").alias(f"{prefix}_{lang}") for lang in langs],
    )
    return rows.join(msgs, rows[key] == msgs[f"__{prefix}_id"], "left").drop(f"__{prefix}_id")


def search_cells(tables: dict[str, DataFrame], value: str, id_col: str = "id", group_col: str = "param") -> DataFrame:
    """Every cell whose text equals ``value``, one hit per matching cell.

    Cells are compared as text (integers plain, doubles in shortest
    round-trip form); nulls never match. Output ``(table, param, id, column)``.
    """
    outs = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != group_col]
        cells = F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("text")) for c in cols]
        )
        hits = F.filter(cells, lambda cell: cell["text"] == F.lit(value))
        outs.append(
            df.select(
                F.lit(name).alias("table"),
                F.col(group_col).alias("param"),
                F.col(id_col).alias("id"),
                F.explode(hits).alias("hit"),
            ).select("table", "param", "id", F.col("hit.column").alias("column"))
        )
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out
