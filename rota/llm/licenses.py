"""Recognise licences by their sentences.

A text is cut into sentences, which may run over several lines; each is
normalised and mapped to the identifier of a known licence sentence, if it is
one. If not, its clauses and then their lines are tried, since titles and
short notices often stand without a full stop. Rules then name the licence for a
sequence of identifiers. Rules are tried in order, so the longer and more
specific ones come first, and a sentence belongs to one licence only.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts without any of these words hold no licence sentence.
TELLING = re.compile(r"licen[sc]e|permission|redistribut|warrant|public domain|copyright|creative commons", re.I)

# A full stop ends a sentence unless it is part of a number, a name or an abbreviation.
FULL_STOP = (r"[.](?![0-9A-Za-z])(?!(?<=\b[Vv][.])[\s*#/]*[0-9])"
             r"(?!(?:(?<=\b[Ii]nc[.])|(?<=\b[Ll]td[.])|(?<=\b[Cc]orp[.])|(?<=\b[Cc]o[.]))[,\s]*[a-z])")
# Lines of a source file's comment count as blank if they hold its mark alone.
BLANK_LINE = r"\n[ \t\r]*(?:[*#;]|//)?[ \t\r]*(?=\n)"
NUMBER = r"\(?(?:[0-9]{1,2}|[a-z])[.)](?=\s)"
LIST_MARK = rf"(?<![Vv]ersion)\n[ \t*#/]*{NUMBER}|(?<=[:;])\s+(?:[-*\u2022](?=\s)|{NUMBER})"
# Where sentences end, then clauses, then lines.
ENDS = [re.compile(f"{FULL_STOP}|{BLANK_LINE}|{LIST_MARK}"), re.compile(r"[!?;]|(?<!Identifier):(?=\s)"), re.compile(r"\n")]

# A machine-readable tag names its licences itself.
TAG = re.compile(r"[^A-Za-z0-9]*SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]*[A-Za-z0-9+)])[^A-Za-z0-9]*")

UNDER = r".*(?:under|terms of) the (?:terms of the )?"
VERSION = r"(?:v|version|v version)? ?"
GNU = {"gpl": "", "lgpl": "(?:lesser|library) ", "agpl": "affero "}
GNU_VERSIONS = {"gpl": ("2", "3"), "lgpl": ("2", "2.1", "3"), "agpl": ("3",)}
CC_TERMS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s", "sa": "share ?alike"}
CC = (r"(?:cc|creative commons) ((?:{by})(?: (?:{nc}))?(?: (?:{nd})| (?:{sa}))?) ([1-4]\.[0-9])"
      .format(**{short: f"{short}|{long}" for short, long in CC_TERMS.items()}))


def _gnu(kind: str, version: str) -> str:
    """The usual notice, or the title of the licence's own text."""
    named = f"gnu {GNU[kind]}general public licen[sc]e "
    number = re.escape(version) + r"(?:\.0)?"
    return (rf"{UNDER}{named}(?:as published by the free software foundation )?(?:either )?{VERSION}{number}( .*)?"
            rf"|{named}version {number}(?: (?:[0-9]+ )?[a-z]+ [0-9]{{4}})?")


# Known sentences in normal form: lower case, words and version numbers parted by single blanks.
SENTENCES = {
    "mit-title": r"(?:the )?mit licen[sc]e",
    "mit-named": r"(?:this (?:software|work|project|file) is )?(?:released|licen[sc]ed|distributed|available) under the (?:terms of the )?mit licen[sc]e",
    "grant-software": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*",
    "notice-included": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted.*",
    "as-is": r"(?:the|this) software is provided as is .*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"(?:1 )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(?:2 )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-names": r"(?:3 )?neither the name of .* may be used to endorse or promote products .*",
    "apache-2": r"(?:this (?:software|work|project|file) is )?licen[sc]ed under the apache licen[sc]e,? version 2(?:\.0)?.*",
    "apache-2-title": r"apache licen[sc]e version 2(?:\.0)?(?: january 2004)?(?: http.*)?",
    **{f"{kind}-{version}": _gnu(kind, version) for kind, versions in GNU_VERSIONS.items() for version in versions},
    "or-later": r"or (?:at your option )?any later version",
    "mpl-2": r".*subject to the terms of the mozilla public licen[sc]e,? v(?:ersion )?\.? ?2(?:\.0)?",
    "epl-1": rf"(?:{UNDER})?eclipse public licen[sc]e {VERSION}1\.0(?: .*)?",
    "epl-2": rf"(?:{UNDER})?eclipse public licen[sc]e {VERSION}2\.0(?: .*)?",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and "
                  r"redistribute it freely subject to the following restrictions",
    "cc-notice": rf"(?:(?:[a-z]+ ){{1,8}}(?:is|are) )?(?:licen[sc]ed|available|released|distributed) under (?:the |a )?(?:terms of the )?{CC}(?: .*)?",
    "cc-title": rf"(?:the )?{CC}(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?",
    "cc0": r".*\bcc0(?: 1\.0)?\b.*",
    "public-domain": r"this is free and unencumbered software released into the public domain",
}
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]

GNU_NAMES = {f"{kind}-{version}": f"{kind.upper()}-{float(version)}" for kind, versions in GNU_VERSIONS.items() for version in versions}

# Sequences of identifiers, most specific first.
RULES = [
    (("grant-software", "notice-included", "as-is"), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("isc-grant", "as-is"), "ISC"),
    *(((sentence, "or-later"), f"{name}-or-later") for sentence, name in GNU_NAMES.items()),
    *(((sentence,), name) for sentence, name in GNU_NAMES.items()),
    (("apache-2",), "Apache-2.0"),
    (("apache-2-title",), "Apache-2.0"),
    (("mpl-2",), "MPL-2.0"),
    (("epl-1",), "EPL-1.0"),
    (("epl-2",), "EPL-2.0"),
    (("zlib-grant",), "Zlib"),
    (("mit-named",), "MIT"),
    (("mit-title",), "MIT"),
    (("cc0",), "CC0-1.0"),
    (("public-domain",), "Unlicense"),
]


def normal(sentence: str) -> str:
    words = re.sub(r"[^a-z0-9.,]+", " ", sentence.lower())
    return re.sub(r",(?= |$)|[.](?![0-9])", "", words).strip(" ,.")


def identify(sentence: str) -> list[str]:
    """The identifiers of a known sentence; those that name the licence itself begin with an equals sign."""
    if tag := TAG.fullmatch(sentence):
        # What follows WITH is an exception, no licence.
        names = re.findall(r"[^\s()]+", re.sub(r"\bWITH\s+\S+", "", tag[1]))
        return ["=" + re.sub(r"-only$", "", re.sub(r"\+$", "-or-later", n)) for n in names if n not in ("AND", "OR")]
    sentence = normal(sentence)
    for name, pattern in _KNOWN:
        if hit := pattern.fullmatch(sentence):
            if name in ("cc-notice", "cc-title"):
                terms = [short for short, long in CC_TERMS.items() if re.search(rf"\b(?:{short}|{long})\b", hit[1])]
                return [f"=CC-{'-'.join(terms).upper()}-{hit[2]}"]
            # The usual notice allows later versions in the same sentence.
            return [name, "or-later"] if name in GNU_NAMES and "any later version" in (hit[1] or "") else [name]
    return []


def identifiers(text: str, level: int = 0, start: int = 0, end: int | None = None) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of the licence sentences of `text` between `start` and `end`."""
    end = len(text) if end is None else end
    if level == 0 and not (TELLING.search(text) or "CC" in text):
        return []
    found = []
    for first, last in [*((m.start(), m.end()) for m in ENDS[level].finditer(text, start, end)), (end, end)]:
        part = text[start:first]
        if TELLING.search(part) or "any later version" in part or "software" in part.lower() or "CC" in part:
            if names := identify(part):
                at = start + re.search("[A-Za-z0-9]", part).start()
                found += [(name, at, start + len(part.rstrip())) for name in names]
            elif level + 1 < len(ENDS):
                found += identifiers(text, level + 1, start, first)
        start = last
    return found


def licenses(text: str) -> list[tuple[str, int, int]]:
    """(licence, start, end) for each rule's match in the sentences of `text`, in order of start."""
    sentences = identifiers(text)
    names = [s[0] for s in sentences]
    found = [(s[0][1:], s[1], s[2]) for s in sentences if s[0].startswith("=")]
    for rule, licence in RULES:
        for i in range(len(names) - len(rule) + 1):
            if tuple(names[i:i + len(rule)]) == rule:
                found.append((licence, sentences[i][1], sentences[i + len(rule) - 1][2]))
                names[i:i + len(rule)] = [""] * len(rule)
    return sorted(found, key=lambda f: f[1:])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, licenses (distinct, sorted) and matches (license, start, end in code points) for each row.

    Texts without a known licence, null and empty ones have empty arrays.
    """
    matches = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            found = [licenses(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted({f[0] for f in x}) for x in found], pa.list_(pa.string())),
                 pa.array([[dict(zip(("license", "start", "end"), f)) for f in x] for x in found], matches)],
                ["doc_id", "licenses", "matches"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, licenses array<string>, matches array<struct<license:string,start:long,end:long>>"))
