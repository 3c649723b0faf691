"""Licence scan by sentence rules, in Spark SQL expressions only.

A text becomes the sequence of the licence sentences it holds, each named by an
identifier.  A licence is found where the sequence holds the sentences of one of
its rules in a row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}]+"
_THING = (
    "(?:app|application|article|code|content|data|dataset|document|documentation|extension|file|font|library|material|module|package|page|plugin"
    "|program|project|repository|script|site|software|source|text|tool|website|work)s?"
)
#: Line ends and blank lines between a heading and what follows.
_GAP = "(?: [¶↵]){0,5}"
_SUBJECT = rf"(?:(?:all|my|our|the|these|this) (?:{_THING} )+|(?!(?:neither|none|nothing|that|what|which|who) )(?:the )?{_WORD} )(?:is|are) "
_LEAD = (
    rf"(?:(?:{_SUBJECT})?(?:also |dual |dually |hereby |made )?(?:available|distributed|licensed|provided|published|released) "
    "under (?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?(?:(?:both|either) (?:of )?(?:the )?)?"
    rf"|spdx license identifier |licen[cs]e{_GAP} (?:the )?)"
)
#: Another licence named first, as in "either of A or B".
_FIRST = rf"(?:(?:{_WORD} ){{1,10}}?(?:and|or) (?:an? |the )?)?"
#: How every notice begins, up to the name of the licence.
_HEAD = rf"(?:{_LEAD}{_FIRST}|{_SUBJECT}(?={_WORD}(?: {_WORD}){{0,7}}? licensed\b))"
_TAIL = (
    "(?: only| licensed)?(?: licen[cs]e){0,3}(?: the license)?(?: or (?:at your option )?(?:any )?later(?: version)?)?"
    "(?: (?:as )?found in the license file(?: in the root directory of this source tree)?)?"
    rf"(?: https?(?: {_WORD}){{1,12}}?)?"
    rf"(?: (?:and|or)(?: {_WORD}){{1,12}}?)?"
    "(?: at your option)?"
    rf"(?: (?:please )?(?:read|refer to|see)(?: {_WORD}){{1,12}}?)?"
    rf"(?: copyright(?: {_WORD}){{1,12}}?)?"
)
_GNU = {
    "gpl": ("GPL", "(?:general public license|gpl)", ("2", "3")),
    "lgpl": ("LGPL", "(?:(?:lesser|library) general public license|lgpl)", ("2", "2.1", "3")),
    "agpl": ("AGPL", "(?:affero general public license|agpl)", ("3",)),
}
_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}


def _version(number: str) -> str:
    return "(?: ?v ?| version | )" + number.replace(".", " ") + ("" if "." in number else "(?: 0)?")


def _named() -> dict[str, tuple[str, str]]:
    """Licence and pattern of its name, by the beginning of its identifiers."""
    names = {
        "mit": ("MIT", "(?:mit|expat)(?: license mit)?"),
        "apache": ("Apache-2.0", f"apache(?: software)?(?: license)?{_version('2.0')}"),
        "mpl-2": ("MPL-2.0", f"(?:mozilla public license|mpl){_version('2.0')}"),
        "epl-2": ("EPL-2.0", f"(?:eclipse public license|epl){_version('2.0')}"),
        "bsd-2": ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
        "bsd-3": ("BSD-3-Clause", "(?:bsd 3 clause|3 clause bsd|(?:modified|new|revised) bsd)"),
        "isc": ("ISC", "isc"),
        "cc0": ("CC0-1.0", "(?:cc0|creative commons (?:cc0|zero))(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    }
    for key, (short, name, versions) in _GNU.items():
        for v in versions:
            names[f"{key}-{v}"] = (f"{short}-{v if '.' in v else v + '.0'}", f"(?:gnu )?{name}{_version(v)}")
    for key, name in _COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            names[f"cc-{key}" if v == "4.0" else f"cc-{key}-{v}"] = (
                f"CC-{key.upper()}-{v}",
                f"(?:cc {key.replace('-', ' ')}|creative commons {name}(?: cc {key.replace('-', ' ')})?) {v.replace('.', ' ')}(?: international| unported| generic)?",
            )
    return names


def _sentences() -> dict[str, str]:
    found = {f"{key}-notice": f"{_HEAD}{name}{_TAIL}" for key, (_, name) in _named().items()}
    found["apache-notice"] += "(?: you may not use this (?:file|software|work) except in compliance with the license)?"
    for key, (_, name, versions) in _GNU.items():
        for v in versions:
            number, later = v.replace(".", " "), "(?: or at your option any later version)?"
            found[f"{key}-{v}-grant"] = (
                f"(?:{_WORD} ){{1,8}}(?:is|are) free software you can redistribute it and or modify it under the terms of the gnu {name} "
                f"(?:as published by the free software foundation (?:either )?version {number}(?: of the license)?{later}"
                f"|version {number} (?:only )?as published by the free software foundation)"
            )
            found[f"{key}-{v}-title"] = f"gnu {name} version {number}(?: \\d+)? (?:february|june|november) \\d+"
    return found | {
        "apache-title": "apache license version 2 0 january 2004",
        "apache-compliance": "you may not use this file except in compliance with the license",
        "mpl-2-title": "mozilla public license version 2 0",
        "mpl-2-grant": f"this source code form is subject to the terms of the mozilla public license{_version('2.0')}",
        "epl-2-title": "eclipse public license v 2 0",
        "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
        "mit-condition": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software",
        "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution(?: and)?",
        "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment(?: this product includes software developed by [^¶]{1,200}?)?",
        "bsd-names": r"neither the names? of (?:[\p{L}\p{N}¶]+ ){1,16}nor the names of (?:its|their|any) contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "unlicense-grant": "this is free and unencumbered software released into the public domain",
        "reserved": f"(?:copyright (?:{_WORD} ){{1,12}})?all rights reserved",
    }


#: Identifiers of licence sentences, and how these read in lower case with single blanks for everything but
#: letters and digits, as regular expressions without capturing groups.
SENTENCES = _sentences()

#: Licence and the sentence identifiers of a rule, in order; where one rule begins another, the longer one counts in that place.
RULES = [
    *((licence, [f"{key}-notice"]) for key, (licence, _) in _named().items()),
    *((_named()[key.rsplit("-", 1)[0]][0], [key]) for key in SENTENCES if key[:3] in ("gpl", "lgp", "agp", "mpl", "epl") and not key.endswith("-notice")),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-title"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("All rights reserved", ["reserved"]),
]

#: A sentence ends after a stop (not that of "v. 2") or at a blank line, which comment marks may fill.
_BREAK = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n[^\p{L}\p{N}\n]*(?=\n)"
#: It may also end at a line break before a capital letter, unless a licence sentence goes on there.
_LINE = r"\n(?=[^\p{L}\n]*\p{Lu})"

#: A tag with licence identifiers is a sentence of its own.
_TAG = r"SPDX-License-Identifier:[^\n]*"


def _any_of(patterns: Iterable[str]) -> str:
    """One pattern for all, which tries the common beginning of notices once."""
    notices = [p.removeprefix(_HEAD) for p in patterns if p.startswith(_HEAD)]
    others = [p for p in patterns if not p.startswith(_HEAD)]
    return "|".join([*others, f"{_HEAD}(?:{'|'.join(notices)})"] if notices else others)


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the licence sentences of a text, in order; a sentence that
    names two licences has one for each."""
    tagged = F.replace(F.regexp_replace(text, _TAG, "\n\n$0\n\n"), F.lit("©"), F.lit(" copyright "))
    marked = F.regexp_replace(F.regexp_replace(tagged, _BREAK, " ¶ "), _LINE, " ↵ ")
    plain = F.concat(F.lit("¶ "), F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}¶↵]+", " "), F.lit(" ¶"))
    known = _any_of(sentences.values()).replace(" ", "(?: ↵)* ")
    found = F.regexp_extract_all(plain, F.lit(rf"[¶↵] +(?:(?:\d+|[a-h]|[ivx]+) )?({known})(?= +[¶↵])"), F.lit(1))

    def named(sentence: Column) -> Column:
        joined = F.regexp_replace(sentence, " ↵", "")
        return F.array_compact(F.array(*(F.when(joined.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in sentences.items())))

    return F.flatten(F.transform(found, named))


def _joined(rule: list[str]) -> str:
    return f"<{'><'.join(rule)}>"


def licence_scan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES
) -> DataFrame:
    """``id, sentence_ids, licences`` for every row.

    ``licences`` lists the licences whose rules match, each once, and is empty for
    texts without any and for null and empty texts.  Repeated rows and null ids are
    kept as they are.
    """
    scanned = docs.select(F.col(id_col).alias("id"), sentence_ids(F.coalesce(F.col(text_col).cast("string"), F.lit("")), sentences).alias("sentence_ids"))
    sequence = F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">"))
    matches = []
    for licence, rule in rules:
        left = sequence
        for longer in sorted((r for _, r in rules if len(r) > len(rule) and r[: len(rule)] == rule), key=len, reverse=True):
            left = F.replace(left, F.lit(_joined(longer)), F.lit("<>"))
        found = left.contains(_joined(rule))
        matches.append(F.when(found, licence))
    return scanned.withColumn("licences", F.array_distinct(F.filter(F.array(*matches), lambda m: m.isNotNull())))
