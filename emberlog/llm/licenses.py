"""License detection by ordered signature rules, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAPS = "[\\x00-/:-`{-\\x7F]+"
"""What lies between words in lower-case text: ASCII characters other than letters and digits."""

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Plain phrases: every place counts as a detection, even inside a more exact one."""

NAMES = """
gpl-1.0      | gnu | gnu (general public license|gpl) (version |v)?1
gpl-2.0      | gnu | gnu (general public license|gpl) (version |v)?2
gpl-3.0      | gnu | gnu (general public license|gpl) (version |v)?3
gpl-2.0      | gpl | gpl ?v?2( 0)?( only| or later)?
gpl-3.0      | gpl | gpl ?v?3( 0)?( only| or later)?
lgpl-2.0     | gnu | gnu library general public license( version 2)?
lgpl-2.1     | gnu | gnu lesser general public license (version |v)?2 1
lgpl-3.0     | gnu | gnu lesser general public license (version |v)?3
lgpl         | gpl | lgpl( v?[23]( [01])?)?
agpl-3.0     | gnu | gnu affero general public license( (version |v)?3)?
agpl         | gpl | agpl( v?3( 0)?)?
gfdl         | gnu | gnu free documentation license( version 1( [123])?)?
apache-1.1   | apache | apache (software )?license (version |v)?1( [01])?
apache-2.0   | apache | apache (software )?license (version |v)?2( 0)?
apache-2.0   | apache | apache 2( 0)?
mit          | licen | mit license
mit          | licen | expat license
mit-0        | licen | mit no attribution( license)?
x11          | licen | x11 license
bsd-2-clause | bsd | (bsd 2 clause|simplified bsd|freebsd)( license)?
bsd-3-clause | bsd | (bsd 3 clause|new bsd|modified bsd|revised bsd)( license)?
bsd-4-clause | bsd | (bsd 4 clause|original bsd)( license)?
0bsd         | bsd | (0bsd|zero clause bsd)( license)?
bsd          | bsd | bsd license
isc          | licen | isc license
zlib         | licen | (zlib|zlib libpng) license
mpl-1.1      | mozilla | mozilla public license (version |v)?1( 1)?
mpl-2.0      | mozilla | mozilla public license (version |v)?2( 0)?
mpl          | mozilla | mozilla public license
epl-1.0      | eclipse | eclipse public license (version |v)?1( 0)?
epl-2.0      | eclipse | eclipse public license (version |v)?2( 0)?
epl          | eclipse | eclipse public license
cddl         | licen | common development and distribution license( (version |v)?1( [01])?)?
cpl-1.0      | licen | common public license( (version |v)?1( 0)?)?
eupl         | licen | european union public licen[cs]e( (version |v)?1( [12])?)?
artistic-2.0 | licen | artistic license (version |v)?2( 0)?
artistic     | licen | artistic license
bsl-1.0      | licen | boost software license( (version |v)?1( 0)?)?
busl-1.1     | licen | business source license( (version |v)?1( 1)?)?
sspl         | licen | server side public license( (version |v)?1)?
elastic-2.0  | licen | elastic license( (version |v)?2( 0)?)?
wtfpl        | licen | do what the fuck you want to public license
postgresql   | licen | postgresql license
python-2.0   | licen | (python software foundation|psf|python) license( version 2( 0)?)?
openssl      | licen | openssl license
php          | licen | php license( (version |v)?3( 01)?)?
ruby         | licen | ruby license
perl         | licen | same terms as perl( itself)?
unlicense    | licen | the unlicense
afl-3.0      | licen | academic free license( (version |v)?3( 0)?)?
osl-3.0      | licen | open software license( (version |v)?3( 0)?)?
ms-pl        | licen | microsoft public license
ms-rl        | licen | microsoft reciprocal license
ofl-1.1      | licen | (sil )?open font license( (version |v)?1( 1)?)?
odbl-1.0     | licen | open (data commons open )?database license( (version |v)?1( 0)?)?
odc-by       | licen | open data commons attribution license
cc0-1.0      | cc | cc0( 1 0)?( universal)?
cc-by        | cc | cc by( [1-4] [05])?
cc-by-sa     | cc | cc by sa( [1-4] [05])?
cc-by-nd     | cc | cc by nd( [1-4] [05])?
cc-by-nc     | cc | cc by nc( [1-4] [05])?
cc-by-nc-sa  | cc | cc by nc sa( [1-4] [05])?
cc-by-nc-nd  | cc | cc by nc nd( [1-4] [05])?
cc-by        | creative | creative commons attribution( [1-4] [05])?( international| unported)?( license)?
cc-by-sa     | creative | creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( license)?
cc-by-nc     | creative | creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( license)?
cc-by-nd     | creative | creative commons attribution no ?deriv(ative)?s( [1-4] [05])?( international| unported)?( license)?
cc-by-nc-sa  | creative | creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)?( license)?
public-domain| domain | (released|placed|dedicated) (in|into|to) the public domain
proprietary  | reserved | all rights reserved
"""
"""Licenses by label, keyword and name, matched against lower-case words joined by single spaces."""

WORDINGS = """
mit          | granted | permission is hereby granted free of charge to any person obtaining a copy of this software
mit          | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
bsl-1.0      | granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1      | granted | permission is hereby granted free of charge to any person obtaining a copy of the font software
isc          | granted | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd         | granted | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
postgresql   | granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd          | redistribution | redistribution and use in source and binary forms
bsd-3-clause | endorse | neither the name of( [^ ]+){1,15} may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
zlib         | misrepresented | the origin of this software must not be misrepresented
apache-2.0   | compliance | you may not use this file except in compliance with the license
unlicense    | unencumbered | this is free and unencumbered software
"""
"""Characteristic sentences of license texts, which often stand without the license's name."""

FORMS = [
    (3, 1.0, "spdx license identifier {}"),
    (2, 0.9, "(licensed|released|distributed|published|available|provided|covered) (under|by|according to) (the )?(terms of )?(the )?{}"),
    (2, 0.8, "(license|licence|copying) (is )?(the )?{}"),
    (1, 0.6, "{}"),
]
"""How a name is used, with the priority and confidence of such a statement. Each name makes a rule per form."""


def signature_rules() -> list[tuple[int, str, str, str, int, float]]:
    """All rules in order: number, plain phrase or null, label, keyword, pattern, priority and confidence."""
    rules = [(phrase, label, phrase.split()[0] if phrase.split()[0] != "mit" else "licen", phrase, 0, 0.5)
             for phrase, label in PHRASES.items()]
    names = [[part.strip() for part in line.split("|", 2)] for line in NAMES.strip().splitlines()]
    rules += [(None, label, keyword, form.format(f"({name})"), priority, confidence)
              for priority, confidence, form in FORMS for label, keyword, name in names]
    rules += [(None, *[part.strip() for part in line.split("|", 2)], 2, 0.9) for line in WORDINGS.strip().splitlines()]
    return [(i, *rule) for i, rule in enumerate(rules)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "licenses") -> DataFrame:
    """Each row of ``docs`` with an array ``into`` of the license statements in its text, by place.

    A detection has ``start`` and ``length`` in words, ``label``, ``phrase`` (the plain phrase, else null),
    ``priority``, ``confidence`` and ``kept``. Rules run only on texts that contain their keyword. A detection is not kept
    when it lies inside an earlier or longer one of the same or a higher priority; between equal places the
    first rule wins. Words are runs of letters, digits and non-ASCII characters in lower case. Null and empty texts have no
    detections. Rows that share an id and text share their detections. A column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    table = signature_rules()
    rules = spark.createDataFrame(table, "rule int, phrase string, label string, keyword string, pattern string, "
                                         "priority int, confidence double")
    keywords = sorted({rule[3] for rule in table})
    lower = F.lower(F.col(text_col).cast("string"))
    gated = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("version"), lower.alias("lower"))
    gated = gated.withColumn("keywords", F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(F.col("lower"), k)))
    gated = gated.where(F.size("keywords") > 0)
    words = F.concat(F.lit(" "), F.regexp_replace("lower", GAPS, " "), F.lit(" "))
    gated = gated.dropDuplicates(["id", "version"]).select(
        "id", "version", F.regexp_replace(words, "  +", " ").alias("words"), F.explode("keywords").alias("keyword"))

    pattern = F.concat(F.lit("(?<= )(?:"), F.col("pattern"), F.lit(")(?= )"))
    tried = gated.join(F.broadcast(rules), "keyword").withColumn("found", F.regexp_extract_all("words", pattern, F.lit(0)))
    # Before word k stand k + 1 spaces. The pieces between the matches tell how many lie before each match.
    pieces = tried.where(F.size("found") > 0).withColumn("gaps", F.transform(F.split("words", pattern), _spaces))
    first = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("places"))
    matches = F.arrays_zip(F.slice("gaps", 1, F.size("found")).alias("gap"), F.transform("found", _spaces).alias("inner"))
    places = F.aggregate(matches, first, lambda done, m: F.struct(
        (done["at"] + m["gap"] + m["inner"]).alias("at"),
        F.concat(done["places"], F.array(F.struct((done["at"] + m["gap"]).alias("start"), (m["inner"] + 1).alias("length")))).alias("places")))
    single = pieces.select("id", "version", "rule", "label", "phrase", "priority", "confidence", F.inline(places["places"]))

    stop = F.col("start") + F.col("length")
    earlier = (Window.partitionBy("id", "version").orderBy("start", F.desc("length"), F.desc("priority"), "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    levels = sorted({rule[5] for rule in table})
    reached = F.coalesce(*[F.when(F.col("priority") == p, F.coalesce(
        F.max(F.when(F.col("priority") >= p, stop)).over(earlier), F.lit(0))) for p in levels])
    detection = F.struct("start", "length", "label", "phrase", "priority", "confidence", "kept")
    grouped = single.withColumn("kept", reached < stop).groupBy("id", "version").agg(F.array_sort(F.collect_list(detection)).alias("found"))

    columns = [F.col(f"`{c}`") for c in docs.columns if c != into]
    key, version, other, found = (f"{into}__{part}" for part in ("id", "version", "other", "found"))
    grouped = grouped.select(F.col("id").alias(other), F.col("version").alias(f"{other}_version"), F.col("found").alias(found))
    rows = docs.select(*columns, F.col(id_col).alias(key), F.xxhash64(F.col(text_col)).alias(version))
    same = rows[key].eqNullSafe(grouped[other]) & (rows[version] == grouped[f"{other}_version"])
    none = F.array().cast(grouped.schema[found].dataType)
    return rows.join(grouped, same, "left").select(*columns, F.coalesce(found, none).alias(into))
