"""Licence notices in texts, recognised by their sentences.

Texts are split into sentences, which are normalised (lower case, only letters
and digits, single blanks) and looked up in a table of sentences that licences
and their notices are made of. A rule is the sequence of sentences that makes
up a notice; a text has a licence when the known sentences in it contain the
rule's sequence, in order and with no other known sentence between. Where one
matched rule contains another, the longer one stands.

Statements such as "This project is released under the MIT License, see LICENSE"
and tags such as "SPDX-License-Identifier: MIT" are brought to one form,
"licensed under mit", before the lookup; one that names several licences gives
each of them. A licence named without the version that its identifier needs is
listed as "LicenseRef-GPL" and the like, unless the text also has a version.

Null and empty texts have no licence. All steps are column expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import stored


# Notices as published by the licences' authors, sentence by sentence, under their SPDX identifiers.
RULES: list[tuple[str, list[str]]] = [
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    (
        "Apache-2.0",
        [
            'Licensed under the Apache License, Version 2.0 (the "License");',
            "you may not use this file except in compliance with the License.",
            "You may obtain a copy of the License at",
        ],
    ),
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    (
        "MIT",
        [
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ],
    ),
    (
        "BSD-2-Clause",
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        ],
    ),
    (
        "BSD-3-Clause",
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        ],
    ),
    ("GPL-3.0-only", ["This work is licensed under the GNU General Public License, version 3."]),
    (
        "GPL-3.0-or-later",
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
        ],
    ),
    (
        "GPL-2.0-or-later",
        [
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
        ],
    ),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
]

# The GNU licences: short name, full name, versions.
_GNU = [
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("AGPL", "Affero General Public License", ("3.0",)),
    ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")),
]


def _gnu_notices() -> Iterator[tuple[str, list[str]]]:
    """The notices of the GNU licences from "you can redistribute it" on, whatever the program is called."""
    by = "as published by the Free Software Foundation"
    for short, full, versions in _GNU[:-1]:
        for version in versions:
            n = version.removesuffix(".0")
            for start in ("you can redistribute it and/or modify it under the terms of", "you can redistribute it and/or modify it under the terms and conditions of"):
                for stop in (",", ";"):
                    yield f"{short}-{version}-or-later", [f"{start} the GNU {full} {by}{stop} either version {n} of the License, or (at your option) any later version."]
                    yield f"{short}-{version}-only", [f"{start} the GNU {full} {by}{stop} version {n} of the License."]
                    yield f"{short}-{version}-only", [f"{start} the GNU {full} {by}{stop} version {n}."]
                yield f"{short}-{version}-only", [f"{start} the GNU {full} version {n} {by}."]
                yield f"{short}-{version}-only", [f"{start} version {n} of the GNU {full} {by}."]


RULES += [
    *_gnu_notices(),
    *(
        (name, [f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {v}{later};"])
        for v in _GNU[-1][2]
        for name, later in ((f"GFDL-{v}-only", ""), (f"GFDL-{v}-or-later", " or any later version published by the Free Software Foundation"))
    ),
    (
        "MIT",
        [
            RULES[4][1][0],
            "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software.",
        ],
    ),
    ("MIT-0", [RULES[4][1][0].replace(", subject to the following conditions:", ".")]),
    *(
        ("ISC", [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."])
        for both in ("and", "and/or")
    ),
    ("0BSD", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."]),
    *(
        ("BSD-3-Clause", [*RULES[6][1][:3], f"Neither the name of {who} may be used to endorse or promote products derived from this software without specific prior written permission."])
        for who in ("the copyright holders nor the names of its contributors", "the copyright holder nor the names of contributors", "the University nor the names of its contributors", "the author nor the names of its contributors")
    ),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    *(
        ("CC0-1.0", [f"To the extent possible under law, the {who} dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."])
        for who in ("author(s) have", "author has", "authors have")
    ),
    ("MPL-1.1", ['The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");']),
    (
        "Zlib",
        [
            "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"
        ],
    ),
]

# What short statements call the licences, without words such as "the", "GNU", "version" and "License" (see _NAME_STEPS).
_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("Expat", "MIT Expat", "MIT X11", "MIT style"),
    "MIT-0": ("MIT No Attribution",),
    "ISC": (),
    "Apache-1.1": ("Apache Software 1.1",),
    "Apache-2.0": ("Apache Software 2.0", "ASL 2.0", "Apache 2.0 Apache 2.0"),
    "0BSD": ("Zero Clause BSD", "BSD Zero Clause"),
    "BSD-2-Clause": ("2 Clause BSD", "Two Clause BSD", "Simplified BSD", "FreeBSD", "BSD 2 Clause Simplified"),
    "BSD-3-Clause": ("3 Clause BSD", "Three Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "BSD 3 Clause New or Revised"),
    "BSD-4-Clause": ("4 Clause BSD", "Four Clause BSD", "Original BSD"),
    "MPL-1.1": ("Mozilla Public 1.1",),
    "MPL-2.0": ("Mozilla Public 2.0", "Mozilla Public MPL 2.0", "Mozilla Public 2.0 MPL 2.0"),
    "EPL-1.0": ("Eclipse Public 1.0",),
    "EPL-2.0": ("Eclipse Public 2.0",),
    "EUPL-1.1": ("European Union Public 1.1",),
    "EUPL-1.2": ("European Union Public 1.2",),
    "CDDL-1.0": (),
    "CDDL-1.1": (),
    "BSL-1.0": ("Boost Software 1.0", "Boost 1.0", "Boost Software", "Boost"),
    "Zlib": ("zlib libpng",),
    "Artistic-2.0": (),
    "OFL-1.1": ("SIL Open Font 1.1", "SIL OFL 1.1", "Open Font 1.1"),
    "ODbL-1.0": ("Open Database 1.0", "Open Database", "ODbL", "Open Data Commons Open Database"),
    "WTFPL": ("Do What The Fuck You Want To Public",),
    "Unlicense": (),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal", "CC0 Universal", "CC 0", "Creative Commons Zero", "Creative Commons Zero 1.0", "Creative Commons CC0", "Creative Commons CC0 1.0", "Creative Commons CC0 1.0 Universal"),
    "LicenseRef-BSD": ("BSD", "BSD style"),
    "LicenseRef-Apache": ("Apache", "Apache Software"),
    "LicenseRef-MPL": ("MPL", "Mozilla Public"),
    "LicenseRef-EPL": ("EPL", "Eclipse Public"),
}
for _short, _full, _versions in _GNU:
    for _v in _versions:
        _called = (f"{_short} {_v}", f"{_full} {_v}", f"{_full} {_short} {_v}", f"{_full} {_v} {_short} {_v}", f"{_v} of {_full}", f"{_v} of {_short}")
        _NAMES[f"{_short}-{_v}-only"] = _called
        _NAMES[f"{_short}-{_v}-or-later"] = tuple(f"{c} or later" for c in _called) + (f"{_v} or later of {_full}", f"{_v} or later of {_short}")
    _NAMES[f"LicenseRef-{_short}"] = (*_NAMES.get(f"LicenseRef-{_short}", ()), _short, _full, f"{_full} {_short}")
for _code, _full in {
    "BY": "Attribution",
    "BY-SA": "Attribution ShareAlike",
    "BY-NC": "Attribution NonCommercial",
    "BY-ND": "Attribution NoDerivatives",
    "BY-NC-SA": "Attribution NonCommercial ShareAlike",
    "BY-NC-ND": "Attribution NonCommercial NoDerivatives",
}.items():
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0", ""):
        _NAMES[f"CC-{_code}-{_v}" if _v else f"LicenseRef-CC-{_code}"] = tuple(
            f"{c} {_v}" for c in (f"CC {_code}", f"Creative Commons {_full}", f"Creative Commons {_code}", f"Creative Commons {_full} CC {_code}", f"Creative Commons {_full} {_v} CC {_code}")
        )

# A normalised sentence that states a licence: who or what, not denied or asked; the verb; and what may follow the name.
_STATES = (
    r"^(?:(?!(?:not|never|no|cannot|t|if|whether|was|were|formerly|previously) )[a-z0-9]++ ){0,14}?"
    r"(?:(?:licensed|released|distributed|available|published|provided|offered|shared|redistributable|open sourced)(?: to you)? under"
    r"|(?:covered|governed) by|licenses this [a-z]++ to you under) (?:(?:either|both|of|the|a|an|terms|and|conditions) )*+"
)
_STATED = "licensed under "
_WAIVES = r"^.* waived all copyright and related (?:or|and) neighboring rights to .*$"
_AFTER = r" (?:see|found in|which|that can be|whose|a copy|as (?:described|found|stated|detailed)|in the|at your option$|for (?:more|further|details)|unless|except|you may|c \d{4})\b.*$"
# Applied in order to what follows "licensed under": one spelling for every name, "plus" for later versions.
_NAME_STEPS = [
    (r" with (?:the )?[a-z0-9 ]*?(?:exception|note)s?(?: \d+)*", ""),
    (r"\b(?:and )?or (?:at your (?:option|choice) )?(?:any )?(?:later|newer|higher)(?: versions?)?\b", "plus"),
    (_AFTER, ""),
    (r"(?<=[a-z])v(?=\d)|\bv(?=\d)", " "),
    (r"(?<=gpl)(?=\d)", " "),
    (r"\bshare alike\b", "sharealike"),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bno ?deriv(?:ative|ative work)?s?\b", "noderivatives"),
    (r"\bcommon development and distribution\b", "cddl"),
    (r"\bnew or revised\b", "new revised"),
    (r"\b(?:the|a|an|licenses?|versions?|v|gnu|international|unported|generic|only|open source)\b", " "),
    (r" +", " "),
    (r"(?<=\d) 0(?= |$)", ""),
]
_BETWEEN_NAMES = r" (?:and or|and|or) "

# Tags and headings whose line, or next line, is the name of a licence.
_TAG = r"(?:^|\n)[^a-z0-9\n]*(?:spdx-license-identifier|license)[ \t]*(?::+(?: *osi approved *::)?|[^a-z0-9:]*\n)[^a-z0-9]*([^\n©]+)"

# A sentence ends at a stop, colon or semicolon before white space, or at an empty line or a list mark.
_END = r"(?<=[.;:])\s+|\n\s*\n|\n\s*[-*\d]+[.)]?\s+"
# What stands before the words of a line: blanks, the marks of a comment (*, //, #, --, ;) or a list, "a)".
_LINE_MARKS = r"(?:^|\n)[^a-z0-9\n]*(?:(?:\d{1,2}|[a-z])\)[^a-z0-9\n]+)?"

# Texts without any of these have no known sentence: they are done after one search.
_MARKS = r"licen[sc]|permission|redistribut|copyright|software|(?:released|distributed|available|published|provided|offered|shared|sourced|you)[^a-z0-9]+under|(?:covered|governed)[^a-z0-9]+by"
_SHORT_VERSION = r"\bv(?:er)?\.[^a-z0-9]*(?=\d)"  # the stop in "v. 2.0" ends no sentence
_TARGETS = r"\]\([^)]*\)|<[^<>]*>|https?://\S+"  # of links


def _plain(text: str) -> str:
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def _sentences(text: str) -> list[str]:
    # pieces of one or two words say nothing alone, but for "version 2"
    return [p for s in re.split(_END, re.sub(_SHORT_VERSION, "version ", text)) if len((p := _plain(s)).split()) > 2 or p.startswith("version ")]


def _wrapped_end() -> str:
    """Where sentences end in wrapped lines without marks: at a stop, an empty line, or a line that begins as a notice does."""
    openings = sorted({r"[^a-z0-9]+".join(_plain(notice[0]).split()[:4]) for _, notice in RULES})
    return r"(?<=[.;:])\s+|\n\s*\n|\n(?=(?:" + "|".join(openings) + r")\b)"


def _stated(sentence: str) -> str:
    """A normalised sentence, in the common form if it states one licence."""
    sentence = re.sub(_STATES, _STATED, re.sub(_WAIVES, _STATED + "cc0", sentence))
    if sentence.startswith(_STATED):
        for pattern, new in _NAME_STEPS:
            sentence = re.sub(pattern, new, sentence)
    return sentence.strip()


def _stated_names(sentence: Column) -> Column:
    """As ``_stated``, for a column with ``_STATED`` in place: an array with one sentence for each licence stated."""
    name = sentence
    for pattern, new in _NAME_STEPS:
        name = F.regexp_replace(name, pattern, new)
    names = F.split(F.substring(name, len(_STATED) + 1, 1 << 30), _BETWEEN_NAMES)
    return F.when(sentence.startswith(_STATED), F.transform(names, lambda n: F.concat(F.lit(_STATED), F.trim(n)))).otherwise(F.array(sentence))


def known_sentences() -> tuple[dict[str, int], list[tuple[str, tuple[int, ...]]]]:
    """Numbers of all normalised sentences, and the rules as sequences of them."""
    numbers: dict[str, int] = {}
    rules = {}
    for name, notice in RULES:
        rules[name, tuple(numbers.setdefault(_stated(s), len(numbers) + 1) for part in notice for s in _sentences(part))] = None
    for name, called in _NAMES.items():
        for other in (name, *called):
            rules[name, (numbers.setdefault(_stated(_STATED + _plain(other)), len(numbers) + 1),)] = None
    return numbers, list(rules)


def licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``licenses`` (sorted SPDX identifiers) and ``sentences`` (how many are known) of rows with a licence."""
    numbers, rules = known_sentences()
    text = F.lower(F.col(text_col))
    rows = docs.where(text.rlike(_MARKS)).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("text", F.regexp_replace(F.regexp_replace("text", "licenc", "licens"), _SHORT_VERSION, "version "))
    # a notice may run over several lines, be a line of its own beside lines without a stop, be wrapped in a comment, or be a tag: all readings are tried
    unmarked = F.regexp_replace(F.regexp_replace("text", r"\r\n?", "\n"), _LINE_MARKS, "\n")
    tags = F.transform(F.regexp_extract_all("text", F.lit(_TAG), F.lit(1)), lambda name: F.concat(F.lit(_STATED), name))
    readings = F.array(F.split("text", _END), F.split("text", _END + r"|\n"), F.split(unmarked, _wrapped_end()), tags)
    split = rows.select("row", "id", F.posexplode(readings).alias("reading", "list")).select("row", "id", "reading", F.posexplode("list").alias("at", "s"))
    linked = F.regexp_replace(F.regexp_replace("s", _TARGETS, " "), r"(?<=\d)\+", " or later")
    sentence = F.trim(F.regexp_replace(linked, "[^a-z0-9]+", " "))
    sentence = F.regexp_replace(F.regexp_replace(sentence, _WAIVES, _STATED + "cc0"), _STATES, _STATED)
    split = split.select("row", "id", "reading", "at", sentence.alias("sentence"))
    split = split.select("row", "id", "reading", "at", F.explode(_stated_names(F.col("sentence"))).alias("sentence"))
    table = docs.sparkSession.createDataFrame(list(numbers.items()), "sentence string, number int")
    known = stored(split.join(F.broadcast(table), "sentence").select("row", "id", "reading", "at", "number"), "licence-sentences")
    # a text's known sentences as ",3,4,5,"; bounded by the text itself
    order = F.transform(F.array_sort(F.collect_list(F.struct("at", "number"))), lambda x: x["number"].cast("string"))
    found = known.groupBy("row", "reading").agg(F.first("id").alias("id"), F.size(F.collect_set("at")).alias("sentences"), F.array_join(order, ",").alias("order"))
    rules_json = json.dumps([{"name": name, "rule": "," + ",".join(map(str, rule)) + ","} for name, rule in rules])
    listed = F.from_json(F.lit(rules_json), "array<struct<name:string,rule:string>>")
    matched = F.filter(listed, lambda r: F.contains(F.concat(F.lit(","), "order", F.lit(",")), r["rule"]))
    both = found.groupBy("row").agg(F.first("id").alias("id"), F.max("sentences").alias("sentences"), F.array_distinct(F.flatten(F.collect_list(matched))).alias("matched"))
    longest = F.filter("matched", lambda r: ~F.exists("matched", lambda o: F.contains(o["rule"], r["rule"]) & (o["rule"] != r["rule"])))
    both = both.select("id", "sentences", F.array_sort(F.array_distinct(F.transform(longest, lambda r: r["name"]))).alias("names"))
    # "LicenseRef-GPL" says nothing more beside "GPL-3.0-only"
    versioned = lambda n: F.exists("names", lambda o: F.regexp_replace(o, r"-\d.*$", "") == F.regexp_replace(n, "^LicenseRef-", ""))
    names = F.filter("names", lambda n: ~(n.startswith("LicenseRef-") & versioned(n)))
    return both.select(F.col("id").alias(id_col), names.alias("licenses"), "sentences").where(F.size("licenses") > 0)
