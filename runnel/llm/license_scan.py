"""Finding licences in texts, sentence by sentence.

The sentences of known notices have identifiers, and a licence is a rule: their identifiers in
order. A text's sentences are normalised and looked up; the sequence of identifiers found is
matched against the rules, longest first. Sentences in between, such as the name of a copyright
holder, may interrupt a rule. SPDX tags name their licences themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import ensure_workers_import

_AS_IS = """The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

#: Full terms, one file for each licence.
FULL_TEXTS = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")
#: How short notices start, and the names that follow.
STARTS = (
    "Licensed under", "Released under", "Distributed under", "Available under",
    *(f"This {what} is {how} under" for what in ("project", "software", "work", "program", "library", "code", "file") for how in ("licensed", "released", "distributed")),
)
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    **{f"{short}-{v}": [f"{name}{mark}{v}" for mark in (", version ", " ", " v", ", v. ")] for short, name, v in (
        ("MPL", "Mozilla Public License", "2.0"), ("EPL", "Eclipse Public License", "1.0"), ("EPL", "Eclipse Public License", "2.0"),
        ("LGPL", "GNU Lesser General Public License", "2.1"),
    )},
    **{f"{short}-{v}.0": [f"GNU {kind}General Public License{mark}{v}{end}" for mark in (", version ", " version ", " v") for end in ("", ".0")] for short, kind, v in (
        ("GPL", "", 2), ("GPL", "", 3), ("LGPL", "Lesser ", 3), ("AGPL", "Affero ", 3),
    )},
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Wordings of each licence or notice; names are SPDX identifiers where there is one.
NOTICES: list[tuple[str, str]] = [
    ("MIT", f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_AS_IS}"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    *(
        (f"{short}-{v}-or-later", f"""This {what} is free software{mark} you can redistribute it and/or modify it under
the terms of the GNU {kind}General Public License as published by the Free Software Foundation{then} either version
{v.removesuffix(".0")} of the License, or (at your option) any later version.""")
        for short, kind, v in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"))
        for what in ("program", "library", "software", "file")
        for mark in ";:"
        for then in ";,"
    ),
    *((f"EPL-{v}", f"""This program and the accompanying materials are made available under the terms of the Eclipse
Public License {mark}{v} which {where}""") for v, mark, where in (
        ("1.0", "v", "accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html."),
        ("2.0", "", "is available at https://www.eclipse.org/legal/epl-2.0/."),
        ("2.0", "v. ", "is available at http://www.eclipse.org/legal/epl-2.0."),
    )),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom
the Software is furnished to do so, all subject to the following:"""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software."""),
    *((name, f"{start} the {spelled}.") for name, spellings in NAMES.items() for spelled in spellings for start in STARTS),
    *(
        (f"CC-{kind}-{v}", f"{start} {article} Creative Commons {name} {v}{where} License.")
        for kind, name in CREATIVE_COMMONS.items()
        for v, where in (("2.0", " Generic"), ("2.5", " Generic"), ("3.0", " Unported"), ("4.0", " International"), ("3.0", ""), ("4.0", ""))
        for article in ("a", "the")
        for start in STARTS
    ),
    *((name, files("runnel.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")) for name in FULL_TEXTS),
    *((f"GPL-{v}.0", f"This work is licensed under the GNU General Public License, version {v}.") for v in (2, 3)),
    *(
        (f"CC-{kind}-{v}", f"{start} CC {kind} {v}.")
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for v in ("2.0", "3.0", "4.0")
        for start in ("Licensed under", "This work is licensed under")
    ),
    ("all-rights-reserved", "All rights reserved."),
]

#: An end mark, unless it belongs to a holder's name (Inc.), or a blank line.
SENTENCE_END = re.compile(r"(?<!\bv)[.:;!?]+(?=\s|$)(?!\s+nor the names? of\b)|\n[ \t]*\n")
#: Every known sentence has one of these, so texts without any need no splitting.
TELLING = ("licen", "software", "copyright", "redistribut", "rights", "liable", "warrant", "mpl")


#: The sentence of BSD notices that names the holder.
HOLDER = re.compile(r"^neither the names? of .+ nor the names of (?:its|the|any|their) contributors may ")
#: A tag with an expression of licences; an exception follows WITH.
_ID = r"\(*[A-Za-z0-9][\w.+-]*\)*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")


def telling(text: str) -> bool:
    lower = text.lower()
    return any(word in lower for word in TELLING)


def normalised(sentence: str) -> str:
    """Lower-case words and numbers with single blanks.

    A leading list number is dropped, and any holder's name stands for all.
    """
    words = re.sub(r"^\d+ (?=\D)", "", " ".join(re.findall(r"[^\W_]+", sentence.lower())))
    return HOLDER.sub("neither the name of the copyright holder nor the names of its contributors may ", words)


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence; single line ends don't end one."""
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    return [(a, b) for a, b in zip([0, *ends], [*ends, len(text)], strict=True) if text[a:b].strip()]


def _rules() -> tuple[dict[str, int], list[tuple[str, tuple[int, ...], tuple[int, ...]]]]:
    """Identifiers of known sentences; for each rule its name, identifiers, and places in the notice."""
    known: dict[str, int] = {}
    rules = {}
    for name, notice in NOTICES:
        told = [(n, normalised(notice[a:b])) for n, (a, b) in enumerate(sentences(notice)) if telling(notice[a:b])]
        ids = tuple(known.setdefault(sentence, len(known)) for _, sentence in told)
        rules.setdefault(ids, (name, ids, tuple(n for n, _ in told)))
    return known, sorted(rules.values(), key=lambda rule: -len(rule[1]))


SENTENCES, RULES = _rules()
#: The rules that start with each sentence.
STARTING: dict[int, list[int]] = {}
for _n, _rule in enumerate(RULES):
    STARTING.setdefault(_rule[1][0], []).append(_n)


#: No known sentence has more words, unless it names a holder; a list number may stand before it.
LONGEST = max(len(sentence.split()) for sentence in SENTENCES) + 1
WORD = re.compile(r"[^\W_]+")
NAMES_HOLDER = re.compile(r"\W*(?:\d+\W+)?neither\W+the\W+names?\W+of\b", re.IGNORECASE)


def beginnings(text: str, start: int, end: int) -> list[int]:
    """Where a known sentence that ends with this one can begin: at its start or on a new line.

    Of lines with too many words after them, only the first one that leads up to a holder's name
    counts, since such a name can be of any length.
    """
    lines = [start, *(m.end() for m in re.compile("\n").finditer(text, start, end))]
    words = [m.start() for m in WORD.finditer(text, start, end)]
    near = bisect_right(lines, words[-LONGEST - 1]) if len(words) > LONGEST else 0
    return [*next(([n] for n in lines[:near] if NAMES_HOLDER.match(text, n, end)), []), *lines[near:]]


def recognised(text: str) -> list[tuple[int, int, int, int]]:
    """Place among the sentences, identifier, start and end of each known sentence.

    A sentence that starts on a new line is also found after a line without an end mark.
    """
    found = []
    for place, (start, end) in enumerate(sentences(text) if telling(text) else []):
        if not telling(text[start:end]):
            continue
        for begin in beginnings(text, start, end):
            known = SENTENCES.get(normalised(text[begin:end]))
            if known is not None:
                begin += len(text[begin:end]) - len(text[begin:end].lstrip())
                found.append((place, known, begin, end))
                break
    return found


def licences(text: str | None, gap: int = 2) -> list[tuple[str, int, int]]:
    """``licence, start, end`` of every licence in a text, in order of their places.

    Up to ``gap`` more sentences than in the notice may stand between two of a rule. Each sentence counts for
    one licence, the one with the longest rule.
    """
    found = recognised(text or "")
    used, matches = set(), []
    for n, first in sorted((n, first) for first, sentence in enumerate(found) for n in STARTING.get(sentence[1], ())):
        name, rule, places = RULES[n]
        run = found[first : first + len(rule)]
        if tuple(s[1] for s in run) != rule or not used.isdisjoint(s[2] for s in run):
            continue
        steps = zip(run, run[1:], places, places[1:], strict=False)
        if all(b[0] - a[0] <= gap + y - x for a, b, x, y in steps):
            used.update(s[2] for s in run)
            matches.append((name, run[0][2], run[-1][3]))
    for tag in SPDX.finditer(text or ""):
        names = re.findall(r"[\w.+-]+", re.sub(r"\sWITH\s+\S+", "", tag[1]))
        matches += [(name.rstrip("."), tag.start(), tag.end()) for name in names if name not in ("AND", "OR")]
    return sorted(matches, key=lambda m: m[1])


def scanned_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, spans`` for every document, repeated rows included.

    ``licences`` holds each name once, sorted; ``spans`` each match with its start and end in
    code points. Both are empty for texts without a licence and for null texts.
    """
    ensure_workers_import(docs.sparkSession)

    @F.pandas_udf("array<struct<licence: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("licence", "start", "end"), m, strict=True)) for m in licences(t)] for t in texts], dtype=object)

    found = docs.select("doc_id", spans("text").alias("spans"))
    return found.select("doc_id", F.array_sort(F.array_distinct("spans.licence")).alias("licences"), "spans")
