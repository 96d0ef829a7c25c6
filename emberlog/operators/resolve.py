"""Rule-based resolution of messy labels to text ids.

Labels look like ``[place] entity``. Each name is rewritten into an ordered
list of candidates (aliases, the parts around a separator, names without a
known suffix, recursively), and the first candidate found in a dictionary of
texts decides the id. The rewrites are computed level by level with Spark over
the distinct names only; the match is one equi-join on a normalised spelling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emberlog.functions import normalize_name, strip_suffix
from emberlog.session import cut_lineage

PLACE_ALIASES = {
    # Place names whose text id is found under another spelling.
    "Lornreach Far North": "Lornreach North",
    "Saltmere - Meeting Hall": "Temple of Saltmere",
}
ENTITY_ALIASES = {
    # Entity names whose text id is found under another spelling.
    "Ironhound Pack": "Ironhound Alpha",
}
PLACE_SEPARATOR = " - "
GENERIC_TAILS = ("Lesser Shrine",)  # tails too generic to stand for a place
PLACE_SUFFIXES = (" Entrance", " Midway")  # removed to reach the enclosing place
ENTITY_SUFFIXES = ("s", " (Solo)", " (Duo)")  # plural and variant markers, removed once
MAX_DEPTH = 64


def split_bracket_label(names: DataFrame, label_col: str = "name") -> DataFrame:
    """Split ``[place] entity`` into ``map_name`` and ``npc_name``.

    One leading '[' is removed, then the rest is split at every '] '; the first
    piece is the place, the second the entity (null when absent), later pieces
    are dropped. Nothing is trimmed.
    """
    rest = F.regexp_replace(F.col(label_col), r"^\[", "")
    pieces = F.split(rest, r"\] ")
    return names.withColumn("map_name", F.get(pieces, 0)).withColumn("npc_name", F.get(pieces, 1))


def _alias_frame(spark: SparkSession, aliases: Mapping[str, str]) -> DataFrame:
    return spark.createDataFrame(
        [(k, v) for k, v in aliases.items()], "alias_from string, alias_to string"
    )


def walk_candidates(
    name: str | None,
    aliases: Mapping[str, str],
    separator: str,
    generic_tails: Sequence[str],
    suffixes: Sequence[str],
    seed_suffixes: Sequence[str] | None = None,
) -> list[str]:
    """Candidate list of one name, in depth-first pre-order (iterative, no recursion limit).

    With ``seed_suffixes`` the root is handled first: its alias ends the list,
    otherwise each seed suffix it ends with is removed once and the rest of the
    walk follows the place rules.
    """
    out: list[str] = []
    if not name:
        return out
    stack: list[str] = []
    if seed_suffixes is not None:
        out.append(name)
        if name in aliases:
            out.append(aliases[name])
            return out
        stack.extend(reversed([name[: -len(s)] for s in seed_suffixes if name.endswith(s)]))
    else:
        stack.append(name)
    while stack:
        n = stack.pop()
        if not n:
            continue
        out.append(n)
        if n in aliases:
            out.append(aliases[n])
            continue
        children = []
        if separator in n:
            head, tail = n.split(separator, 1)
            if tail not in generic_tails:
                children.append(tail)
            children.append(head)
        children.extend(n[: -len(s)] for s in suffixes if n.endswith(s))
        stack.extend(reversed(children))
    return out


def _candidates_in_batches(
    names: DataFrame,
    aliases: Mapping[str, str],
    seed_suffixes: Sequence[str] | None,
    separator: str,
    generic_tails: Sequence[str],
    suffixes: Sequence[str],
) -> DataFrame:
    """Candidate lists of the distinct names, computed per Arrow batch in the executors."""
    import pandas as pd

    rules = (dict(aliases), separator, tuple(generic_tails), tuple(suffixes), seed_suffixes)

    def expand(batches):
        al, sep, tails, sufs, seeds = rules
        for batch in batches:
            rows_name, rows_pos, rows_cand = [], [], []
            for n in batch["name"]:
                for i, c in enumerate(walk_candidates(n, al, sep, tails, sufs, seeds)):
                    rows_name.append(n)
                    rows_pos.append(i)
                    rows_cand.append(c)
            yield pd.DataFrame({"name": rows_name, "position": pd.Series(rows_pos, dtype="int32"), "candidate": rows_cand})

    distinct = names.select("name").filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    return distinct.mapInPandas(expand, "name string, position int, candidate string")


def candidate_walk_levels(
    names: DataFrame,
    aliases: Mapping[str, str],
    seed_suffixes: Sequence[str] | None,
    separator: str,
    generic_tails: Sequence[str],
    suffixes: Sequence[str],
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Pre-order candidate lists for the distinct names in column ``name``.

    Every emitted node carries a ``rank`` path of one character per step
    (alias '0', tail '1', head '2', suffixes from '3'), so sorting ranks as text
    is the depth-first pre-order of the walk. A node is expanded only if it is
    walkable; an alias is emitted but not expanded. Each level is cut from the
    lineage, and the loop fails loudly if work remains after ``max_depth``.
    """
    spark = names.sparkSession
    alias_df = F.broadcast(_alias_frame(spark, aliases))
    roots = (
        names.select("name")
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
        .select(
            "name",
            F.lit("").alias("rank"),
            F.col("name").alias("candidate"),
            F.lit("seed" if seed_suffixes is not None else "walk").alias("mode"),
        )
    )
    frontier = cut_lineage(roots)
    emitted = [frontier]
    for _ in range(max_depth):
        if frontier.isEmpty():
            break
        with_alias = frontier.join(
            alias_df, frontier["candidate"] == alias_df["alias_from"], "left"
        )
        cur = F.col("candidate")
        has_sep = cur.contains(separator)
        sep_pos = F.instr(cur, separator)
        head = F.substring(cur, F.lit(1), sep_pos - F.lit(1))
        tail = F.substr(cur, sep_pos + F.lit(len(separator)))
        walk_children = [
            F.struct(F.lit("1").alias("code"), tail.alias("child"),
                     (has_sep & ~tail.isin(*generic_tails) if generic_tails else has_sep).alias("ok"),
                     F.lit("walk").alias("mode")),
            F.struct(F.lit("2").alias("code"), head.alias("child"), has_sep.alias("ok"),
                     F.lit("walk").alias("mode")),
        ]
        for i, suf in enumerate(suffixes):
            walk_children.append(
                F.struct(F.lit(str(3 + i)).alias("code"), strip_suffix(cur, suf).alias("child"),
                         cur.endswith(suf).alias("ok"), F.lit("walk").alias("mode"))
            )
        seed_children = []
        for i, suf in enumerate(seed_suffixes or ()):
            seed_children.append(
                F.struct(F.lit(str(1 + i)).alias("code"), strip_suffix(cur, suf).alias("child"),
                         cur.endswith(suf).alias("ok"), F.lit("walk").alias("mode"))
            )
        alias_child = F.array(
            F.struct(F.lit("0").alias("code"), F.col("alias_to").alias("child"), F.lit(True).alias("ok"),
                     F.lit("leaf").alias("mode"))
        )
        by_mode = F.when(F.col("mode") == "walk", F.array(*walk_children))
        if seed_children:
            by_mode = by_mode.when(F.col("mode") == "seed", F.array(*seed_children))
        children = F.when(F.col("alias_to").isNotNull(), alias_child).otherwise(by_mode)
        kept = F.filter(
            children, lambda c: c["ok"] & c["child"].isNotNull() & ((c["child"] != "") | (c["mode"] == "leaf"))
        )
        nxt = (
            with_alias.filter(F.col("mode") != "leaf")
            .select("name", "rank", F.explode(kept).alias("c"))
            .select(
                "name",
                F.concat("rank", F.col("c.code")).alias("rank"),
                F.col("c.child").alias("candidate"),
                F.col("c.mode").alias("mode"),
            )
        )
        frontier = cut_lineage(nxt)
        emitted.append(frontier)
    else:
        if not frontier.isEmpty():
            raise RuntimeError(f"candidate walk did not finish within {max_depth} levels")
    out = emitted[0]
    for level in emitted[1:]:
        out = out.unionByName(level)
    w = F.row_number().over(Window.partitionBy("name").orderBy("rank"))
    return out.select("name", (w - 1).cast("int").alias("position"), "candidate", "rank")


def place_candidates(
    names: DataFrame,
    aliases: Mapping[str, str] = PLACE_ALIASES,
    separator: str = PLACE_SEPARATOR,
    generic_tails: Sequence[str] = GENERIC_TAILS,
    suffixes: Sequence[str] = PLACE_SUFFIXES,
) -> DataFrame:
    """Ordered rewrites ``(name, position, candidate)`` of each distinct place name.

    walk(n): emit n; if n has an alias, emit it and stop; if n contains the
    separator, walk the tail (unless generic) then the head; then walk n
    without each suffix it ends with.
    """
    return _candidates_in_batches(names, aliases, None, separator, generic_tails, suffixes)


def entity_candidates(
    names: DataFrame,
    aliases: Mapping[str, str] = ENTITY_ALIASES,
    seed_suffixes: Sequence[str] = ENTITY_SUFFIXES,
    separator: str = PLACE_SEPARATOR,
    generic_tails: Sequence[str] = GENERIC_TAILS,
    suffixes: Sequence[str] = PLACE_SUFFIXES,
) -> DataFrame:
    """Ordered rewrites of each distinct entity name.

    Emit the name; an alias is emitted and ends the list. Otherwise, for each
    plural or variant suffix the name ends with, the place walk (with the
    entity aliases) of the name without it follows. No suffix is removed twice.
    """
    return _candidates_in_batches(names, aliases, seed_suffixes, separator, generic_tails, suffixes)


def text_dictionary(table: DataFrame, tag: str, lang: str = "engus") -> DataFrame:
    """Dictionary rows of one tag: the best row per exact spelling, with its norm.

    Rows are ordered base part first, then add-on ascending, then id; only the
    first row of each spelling can ever win, so the rest are dropped before
    the match join (this bounds every join key by the number of spellings).
    """
    text = F.col(f"text_{lang}")
    order = F.struct(F.col("dlc").isNotNull().alias("is_dlc"), F.col("dlc"), F.col("id"))
    return (
        table.filter((F.col("tag") == tag) & text.isNotNull())
        .groupBy(text.alias("text"))
        .agg(F.min(order).alias("order"))
        .select("text", normalize_name(F.col("text")).alias("norm"), "order")
    )


def resolve_names(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Text id of each name: the first candidate that matches, exactly or else normalised.

    Score = (candidate position, not exact, dictionary order); the smallest
    wins. An exact match is also a normalised match, so one equi-join on the
    norm finds both. Names with no match get a null ``text_id``.
    """
    cands = candidates.select("name", "position", "candidate", normalize_name(F.col("candidate")).alias("norm"))
    hits = cands.join(dictionary.withColumnRenamed("text", "dict_text"), "norm").select(
        "name",
        F.struct(
            F.col("position"),
            (F.col("dict_text") != F.col("candidate")).alias("not_exact"),
            F.col("order"),
        ).alias("score"),
        F.col("order.id").alias("text_id"),
    )
    best = hits.groupBy("name").agg(F.min_by("text_id", "score").alias("text_id"))
    names = candidates.select("name").distinct()
    return names.join(best, "name", "left")


def unresolved_names(labels: DataFrame) -> DataFrame:
    """Distinct non-empty labels left unresolved.

    ``labels`` has ``map_name, npc_name, map_text_id, npc_text_id``. Places are
    reported by ``(map_name, npc_name)``, entities by ``npc_name``.
    """
    places = labels.filter(
        F.col("map_name").isNotNull() & (F.col("map_name") != "") & F.col("map_text_id").isNull()
    ).select(F.lit("place").alias("kind"), "map_name", "npc_name")
    entities = labels.filter(
        F.col("npc_name").isNotNull() & (F.col("npc_name") != "") & F.col("npc_text_id").isNull()
    ).select(F.lit("entity").alias("kind"), F.lit(None).cast("string").alias("map_name"), "npc_name")
    return places.unionByName(entities).distinct()
