"""Recognise licences from their sentences.

A text is brought to a plain form without comment marks, in which a table of known
licence sentences is searched. Known sentences begin and end where a sentence, a
clause or a line does, and may be wrapped over any number of lines. The
identifiers found, in text order, are held against ordered licence rules: the
first rule whose identifiers follow each other in the text names a licence and
uses them up, so that a full licence text wins over the short notice it contains.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Creative Commons licences and their full names.
COMMONS = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial", "by-nd": "attribution noderivatives",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives",
}

#: Identifiers of known licence sentences and their plain forms: lower case, only
#: letters, digits and the dots inside numbers, single spaces.
SENTENCES: dict[str, tuple[str, ...]] = {
    "apache2-notice": ("licensed under the apache license version 2.0", "licensed under the apache license version 2.0 the license"),
    "apache2-use": ("you may not use this file except in compliance with the license",),
    "apache2-copy": ("you may obtain a copy of the license at http www apache org licenses license 2.0",
                     "you may obtain a copy of the license at https www apache org licenses license 2.0"),
    "apache2-warranty": (
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",),
    "apache2-terms": ("see the license for the specific language governing permissions and limitations under the license",),
    "apache2-title": ("apache license version 2.0 january 2004",),
    "mit-notice": ("released under the mit license", "licensed under the mit license", "mit license",
                   "this project is licensed under the mit license", "distributed under the mit license",
                   *(f"this project is licensed under the mit license see the license {file}{details}"
                     for file in ("file", "md file", "txt file") for details in ("", " for details"))),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions",),
    "mit-condition": ("the above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the software",),
    "as-is": ("the software is provided as is without warranty of any kind express or implied including but not limited "
              "to the warranties of merchantability fitness for a particular purpose and noninfringement",),
    "gpl3-notice": ("this work is licensed under the gnu general public license version 3",
                    "licensed under the gnu general public license version 3", "licensed under the gnu gpl v3"),
    "gpl2-notice": ("this work is licensed under the gnu general public license version 2",
                    "licensed under the gnu general public license version 2", "licensed under the gnu gpl v2"),
    "gpl3-title": ("gnu general public license version 3 29 june 2007",),
    "gpl2-title": ("gnu general public license version 2 june 1991",),
    "agpl3-title": ("gnu affero general public license version 3 19 november 2007",),
    "lgpl3-title": ("gnu lesser general public license version 3 29 june 2007",),
    "lgpl21-title": ("gnu lesser general public license version 2.1 february 1999",),
    "gpl3-grant": ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license as published by the free software foundation either version 3 of the "
                   "license or at your option any later version",),
    "gpl2-grant": ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license as published by the free software foundation either version 2 of the "
                   "license or at your option any later version",),
    "gpl-warranty": ("this program is distributed in the hope that it will be useful but without any warranty without "
                     "even the implied warranty of merchantability or fitness for a particular purpose",
                     "this library is distributed in the hope that it will be useful but without any warranty without "
                     "even the implied warranty of merchantability or fitness for a particular purpose"),
    "gpl-terms": ("see the gnu general public license for more details",),
    "lgpl-terms": ("see the gnu lesser general public license for more details",),
    "agpl-terms": ("see the gnu affero general public license for more details",),
    "isc-grant": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted provided that the above copyright notice and this permission notice appear in all copies",),
    "isc-warranty": ("the software is provided as is and the author disclaims all warranties with regard to this software "
                     "including all implied warranties of merchantability and fitness",),
    "bsd-grant": ("redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",),
    "bsd-source": ("redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer",),
    "bsd-binary": ("redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution",),
    "bsd-names": ("neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission",),
    "mpl2-notice": ("this source code form is subject to the terms of the mozilla public license v 2.0",
                    "licensed under the mozilla public license version 2.0"),
    "cc0-notice": ("this work is dedicated to the public domain under cc0 1.0", "licensed under cc0 1.0"),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "reserved": ("all rights reserved",),
} | {
    f"cc-{kind}-{version}": tuple(
        f"{start}licensed under {name}" for start in ("", "this work is ")
        for name in (f"cc {kind.replace('-', ' ')} {version}", f"a creative commons {kind.replace('-', ' ')} license {version}",
                     *(f"{article} creative commons {full} {version} {scope} license" for article in ("a", "the"))))
    for kind, full in COMMONS.items() for version, scope in (("3.0", "unported"), ("4.0", "international"))
} | {
    f"{name}-grant": tuple(
        f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind} general public "
        f"license as published by the free software foundation either version {version} of the license or at your option any later version"
        for work in ("program", "library"))
    for name, kind, version in (("agpl3", "affero", "3"), ("lgpl3", "lesser", "3"), ("lgpl21", "lesser", "2.1"))
}

#: Licence rules, tried in this order: the licence and the sentence identifiers that must follow each other.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("apache2-notice", "apache2-use", "apache2-copy", "apache2-warranty", "apache2-terms")),
    ("Apache-2.0", ("apache2-use", "apache2-copy", "apache2-warranty", "apache2-terms")),
    # A full text ends with the notice to put into files.
    ("GPL-3.0-only", ("gpl3-title", "gpl3-grant", "gpl-warranty", "gpl-terms")),
    ("GPL-2.0-only", ("gpl2-title", "gpl2-grant", "gpl-warranty", "gpl-terms")),
    ("AGPL-3.0-only", ("agpl3-title", "agpl3-grant", "gpl-warranty", "agpl-terms")),
    ("LGPL-2.1-only", ("lgpl21-title", "lgpl21-grant", "gpl-warranty", "lgpl-terms")),
    ("AGPL-3.0-or-later", ("agpl3-grant", "gpl-warranty", "agpl-terms")),
    ("LGPL-3.0-or-later", ("lgpl3-grant", "gpl-warranty", "lgpl-terms")),
    ("LGPL-2.1-or-later", ("lgpl21-grant", "gpl-warranty", "lgpl-terms")),
    ("GPL-3.0-or-later", ("gpl3-grant", "gpl-warranty", "gpl-terms")),
    ("GPL-2.0-or-later", ("gpl2-grant", "gpl-warranty", "gpl-terms")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-notice", "mit-grant", "mit-condition", "as-is")),
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("ISC", ("isc-grant", "isc-warranty")),
    ("ISC", ("isc-grant",)),
    ("AGPL-3.0-or-later", ("agpl3-grant",)),
    ("LGPL-3.0-or-later", ("lgpl3-grant",)),
    ("LGPL-2.1-or-later", ("lgpl21-grant",)),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-2.0-only", ("gpl2-notice",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("Apache-2.0", ("apache2-title",)),
    ("Apache-2.0", ("apache2-notice",)),
    ("MIT", ("mit-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("Unlicense", ("unlicense",)),
    *((f"CC-{name[3:].upper()}", (name,)) for name in SENTENCES if name.startswith("cc-")),
    ("All-Rights-Reserved", ("reserved",)),
)

#: Every known sentence holds one of these words; other sentences are passed over early.
HINT = r"(?i)licen|permi|copyright|warrant|redistribut|free\W+software|public\W+domain|rights\W+reserved"


def _any_of(forms: list[str]) -> str:
    """A pattern for plain forms, the longest first, whatever marks of ``plain_text`` stand between their words."""
    return "(?:{})".format("|".join(re.escape(form).replace("\\ ", "[ |/;]+") for form in sorted(forms, key=len, reverse=True)))


_FORMS = [form for forms in SENTENCES.values() for form in forms]
#: Known sentences begin and end at marks. Those longer than any notice may also stand between other words, as in
#: texts that lost their line breaks.
#: A short notice with more of the same sentence behind it may say anything, but for Apache's own next words.
_KNOWN = "((?<=[ |/;]){}(?=[ |/;])|(?<=[|/;]|[|/;] ){}(?= ?[|/]| ?; you may not use))".format(
    _any_of([form for form in _FORMS if form.count(" ") > 12]), _any_of([form for form in _FORMS if form.count(" ") <= 12]))


_HOLDER = r"neither the names? of .{1,200}? nor the names? of (?:its|their|the) contributors may".replace(" ", "[ |/;]+")


def plain_text(text: Column) -> Column:
    """Lower case, only letters, digits and the dots inside numbers, single spaces, and two marks.

    ``|`` stands where a sentence or paragraph ends, ``/`` where one may end: after a
    colon, and after a line unless the next one goes on in lower case. Semicolons stay.
    """
    lines = F.regexp_replace(F.translate(text, "|/", "  "), r"\r\n?", "\n")
    # Comment marks, bullets and the letters of lists go, so lines of marks alone are blank.
    lines = F.regexp_replace(lines, r"(?m)^[^\p{L}\p{N}\n]*(?:(?:dnl|rem|REM)(?=\s)|[0-9A-Za-z]{1,2}[)])?[^\p{L}\p{N}\n]*", "")
    marked = F.regexp_replace(lines, r"[.!?](?=\s)|\n{2,}", "|")
    marked = F.regexp_replace(marked, r"\n(?!\p{Ll})|:", "/")
    kept = F.regexp_replace(F.lower(marked), r"(?<![0-9])[.]|[.](?![0-9])|[^\p{L}\p{N}.|/;]+", " ")
    plain = F.regexp_replace(kept, " +", " ")
    # Whoever holds the rights is named in the last clause of BSD licences.
    plain = F.regexp_replace(plain, _HOLDER, "neither the name of the copyright holder nor the names of its contributors may")
    return F.concat(F.lit("|"), plain, F.lit("|"))


def _known_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order; null for other licence sentences."""
    known = F.create_map(*(F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (form, name)))
    # Every second part is a known sentence.
    parts = F.split(F.regexp_replace(plain_text(text), _KNOWN, "\n$1\n"), "\n")

    def ids(part: Column, place: Column) -> Column:
        others = F.filter(F.split(part, "[|]"), lambda s: s.rlike(HINT))
        return F.when(place % 2 == 1, F.array(F.try_element_at(known, F.regexp_replace(part, "[ |/;]+", " ")))).otherwise(
            F.transform(others, lambda _: F.lit(None).cast("string")))

    return F.flatten(F.transform(parts, ids))


def _apply_rules(ids: Column) -> Column:
    """The licences whose identifiers follow each other, and the identifiers that no rule used."""
    # The copyright line above a full licence text may reserve all rights that the text does not give.
    with_reserved = ((licence, names) for licence, rule in RULES
                     for names in ((("reserved", *rule), rule) if len(rule) > 1 else (rule,)))
    rules = F.array(*(
        F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{name}>" for name in names)).alias("names"))
        for licence, names in with_reserved))
    line = F.concat_ws("", F.transform(ids, lambda name: F.concat(F.lit("<"), name, F.lit(">"))))
    start = F.struct(line.alias("left"), F.array().cast("array<string>").alias("licences"))

    def step(state: Column, rule: Column) -> Column:
        used = F.struct(F.replace(state["left"], rule["names"], F.lit("|")).alias("left"),
                        F.array_append(state["licences"], rule["licence"]).alias("licences"))
        return F.when(F.contains(state["left"], rule["names"]), used).otherwise(state)

    return F.reduce(rules, start, step)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that each document names.

    Returns ``key``, ``licences`` (each once, in the order of the rules),
    ``sentences`` (identifiers of all known licence sentences, in text order),
    ``unknown_sentences`` (sentences that speak of licences but are not known) and
    ``status``: ``licensed``, ``partial`` (known sentences that complete no rule),
    ``unknown`` or ``none``. Null and empty texts have status ``none``.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Few texts speak of licences at all; only those are split.
    ids = F.when(body.rlike(HINT), _known_ids(body)).otherwise(F.array().cast("array<string>"))
    found = docs.select(F.col(key).alias("key"), ids.alias("ids")).withColumn("names", F.array_compact("ids"))
    found = found.withColumn("licences", F.when(
        F.size("names") > 0, F.array_distinct(_apply_rules(F.col("names"))["licences"])
    ).otherwise(F.array().cast("array<string>")))
    unknown = F.size("ids") - F.size("names")
    return found.select(
        F.col("key").alias(key), "licences", F.col("names").alias("sentences"), unknown.alias("unknown_sentences"),
        F.when(F.size("licences") > 0, "licensed").when(F.size("names") > 0, "partial")
        .when(unknown > 0, "unknown").otherwise("none").alias("status"),
    )
