"""Chat records of different layouts as training text, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

LAYOUTS = {
    "messages": {"list": "messages", "role": "role", "text": "content"},
    "conversations": {"list": "conversations", "role": "from", "text": "value",
                      "roles": {"human": "user", "gpt": "assistant"}},
    "prompt_response": {"turns": [("user", ["prompt"]), ("assistant", ["response"])]},
    "prompt_completion": {"turns": [("user", ["prompt"]), ("assistant", ["completion"])]},
    "question_answer": {"turns": [("user", ["question"]), ("assistant", ["answer"])]},
    "system_question_response": {"turns": [("system", ["system_prompt"]), ("user", ["question"]), ("assistant", ["response"])]},
    "instruction_output": {"turns": [("user", ["instruction"]), ("assistant", ["output"])]},
    "instruction_input_output": {"turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
}
"""Known layouts: either a list of turns with its field names, or the fields that make up each turn."""

TURNS = "array<struct<role: string, text: string>>"
START, STOP = "<|im_start|>", "<|im_end|>"
CONTROL = "([<\\[])(~*)(\\|[a-z_]+\\|>|/?s>|</?SYS>>|/?INST\\])"
"""Control strings of common chat templates, with any number of escape marks after their first character."""


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields of a type, with [] for the elements of a list."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return field_paths(kind.elementType, prefix + "[]") if isinstance(kind, ArrayType) else [prefix]


def layout_paths(layout: dict) -> list[str]:
    """The field paths that records of a layout fill."""
    if "list" in layout:
        return [f"{layout['list']}[].{layout[k]}" for k in ("role", "text")]
    return [field for _, fields in layout["turns"] for field in fields]


def schema_fingerprint(records: DataFrame, paths: list[str]) -> Column:
    """A hash of those of the nested field ``paths`` that a record fills, sorted; null fields and empty lists don't count."""
    fields = {p: f for f in records.schema.fields for p in field_paths(f.dataType, f.name)}

    def filled(path: str) -> Column:
        value = F.col(f"`{fields[path].name}`")
        return F.size(value) > 0 if isinstance(fields[path].dataType, ArrayType) else value.isNotNull()

    return F.xxhash64(F.concat_ws("\n", *[F.when(filled(p), F.lit(p)) for p in sorted(paths)]))


def layouts_by_fingerprint(records: DataFrame, layouts: dict[str, dict]) -> tuple[list[str], Column]:
    """The field paths of all ``layouts`` that ``records`` can have, and a map from every fingerprint of them to its layout.

    The map covers each combination of a record's filled columns, so it suits layouts with up to about a dozen columns.
    """
    columns = {p: f.name for f in records.schema.fields for p in field_paths(f.dataType, f.name)}
    possible = {label: layout_paths(layout) for label, layout in layouts.items() if set(layout_paths(layout)) <= columns.keys()}
    paths = sorted({p for own in possible.values() for p in own})
    names, found = sorted({columns[p] for p in paths}), []
    for n in range(1, len(names) + 1):
        for filled in combinations(names, n):
            there = [p for p in paths if columns[p] in filled]
            fitting = [label for label, own in possible.items() if set(own) <= set(there)]
            if fitting:
                found += [F.xxhash64(F.lit("\n".join(there))), F.lit(max(fitting, key=lambda label: len(possible[label])))]
    return paths, F.create_map(*found) if found else F.lit(None).cast("map<long, string>")


def _turn_mapping(layout: dict) -> Callable[[Column], Column]:
    """How one element of a layout's list becomes a turn."""
    def turn(element: Column) -> Column:
        role, text = (F.coalesce(element[layout[k]].cast("string"), F.lit("")) for k in ("role", "text"))
        named = F.coalesce(*[F.when(role == old, new) for old, new in layout.get("roles", {}).items()], role)
        return F.struct(named.alias("role"), text.alias("text"))

    return turn


def canonical_turns(records: DataFrame, into: str = "turns", layouts: dict[str, dict] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the name of the layout their fields match, and the turns it maps to.

    A table may hold records of several layouts. A record's fingerprint selects the layout with the most fields among those whose
    fields it fills, the first of ``layouts`` between equals; its other fields are ignored. Empty lists don't count as filled. Turns
    have a role and a text; null texts are empty and null roles are empty. Records that match no layout get null for both. Columns named ``layout`` and ``into`` are replaced.
    """
    paths, known = layouts_by_fingerprint(records, layouts)
    name, turns = F.try_element_at(known, schema_fingerprint(records, paths)), F.lit(None).cast(TURNS)
    for label, layout in layouts.items():
        if not set(layout_paths(layout)) <= set(paths):
            continue
        if "list" in layout:
            made = F.transform(F.col(layout["list"]), _turn_mapping(layout))
        else:
            made = F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *[F.when(F.col(f"`{f}`") != "", F.col(
                f"`{f}`").cast("string")) for f in parts]).alias("text")) for role, parts in layout["turns"]])
        turns = F.when(name == label, made).otherwise(turns)
    return records.withColumns({"layout": name, into: turns})


def escape(text: Column) -> Column:
    """Break every control string by one more mark after its first character."""
    return F.regexp_replace(text, CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, CONTROL.replace("(~*)", "~(~*)"), "$1$2$3")


def format_turns(records: DataFrame, turns: str = "turns", into: str = "formatted", spans: str = "loss_spans") -> DataFrame:
    """``records`` with their turns as one training text, and the spans of it that count towards the loss.

    Each turn is written as a start mark with its role, its text and an end mark. Control strings inside texts are escaped,
    so ``read_turns`` gives back every turn. Spans have a ``start`` from 0 and a ``length`` in characters, one for each
    assistant text. No turns give an empty text, null turns give null.
    """
    role = lambda t: F.replace(F.replace(escape(t["role"]), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    parts = records.withColumn("__parts", F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), role(t), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learn"))))
    whole = F.array_join(F.transform("__parts", lambda p: F.concat(p["head"], p["body"], F.lit(STOP + "\n"))), "")
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def add(done: Column, p: Column) -> Column:
        start, length = done["at"] + F.length(p["head"]), F.length(p["body"])
        more = F.when(p["learn"], F.concat(done["spans"], F.array(F.struct(start.alias("start"), length.alias("length")))))
        return F.struct((start + length + len(STOP) + 1).alias("at"), more.otherwise(done["spans"]).alias("spans"))

    return parts.withColumns({into: whole, spans: F.aggregate("__parts", first, add)["spans"]}).drop("__parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a text made by ``format_turns``."""
    pieces = F.split(formatted, "<\\|im_end\\|>\n")
    role = lambda p: unescape(F.replace(F.replace(F.substring_index(p, "\n", 1), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        role(F.substr(p, F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def read_spans(formatted: Column, spans: Column) -> Column:
    """The texts under the loss spans, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))
