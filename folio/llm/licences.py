"""Licence scans by sentence rules.

A text is cut into sentences, each is normalised to lower-case words, and sentences that are known
from licence texts and notices are replaced by their identifiers. The sequence of identifiers is
then matched against the rules in order: a rule names the passages that a licence consists of, in
their order, and takes them out of the sequence, so that a longer licence is recognised before a
shorter one that it contains. Identifiers that no rule takes are reported as leftovers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.tables import table

# Passages of licence texts by name. Stops count: one that ends a sentence cuts the passage in two.
PASSAGES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    # The words before these name the holder.
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    **{
        f"{short}-any-later:{version}{wording}": f"This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation{pause} either version {version} of the License, or (at your option) any later version."
        for short, work, kind, versions in (("gpl", "program", "", ("2", "3")), ("lgpl", "library", "Lesser ", ("2.1", "3")), ("agpl", "program", "Affero ", ("3",)))
        for version in versions for wording, stop, pause in (("", ":", ","), ("-older", ";", ";"))
    },
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    # The heads of the full texts.
    "title:Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "title:GPL-2.0": "GNU General Public License Version 2, June 1991",
    "title:GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "title:LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "title:LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "title:AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "title:MPL-2.0": "Mozilla Public License Version 2.0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
LEADS = (
    "licensed under", "licensed under the", "released under", "released under the", "distributed under the",
    "this work is licensed under", "this work is licensed under the", "this software is released under the",
    "spdx license identifier", "license",
)
# Licences by the names that notices and tags give them.
NAMES = {
    "mit license": "MIT", "mit": "MIT", "isc license": "ISC", "isc": "ISC",
    "apache license version 2 0": "Apache-2.0", "apache license 2 0": "Apache-2.0", "apache 2 0": "Apache-2.0",
    "bsd 2 clause license": "BSD-2-Clause", "bsd 2 clause": "BSD-2-Clause", "bsd 3 clause license": "BSD-3-Clause", "bsd 3 clause": "BSD-3-Clause",
    "gnu general public license version 2": "GPL-2.0", "gpl 2 0": "GPL-2.0", "gplv2": "GPL-2.0",
    "gnu general public license version 3": "GPL-3.0", "gpl 3 0": "GPL-3.0", "gplv3": "GPL-3.0",
    "gnu lesser general public license version 3": "LGPL-3.0", "gnu affero general public license version 3": "AGPL-3.0",
    "gnu lesser general public license version 2 1": "LGPL-2.1", "lgpl 2 1": "LGPL-2.1", "lgpl 2 1 only": "LGPL-2.1", "lgpl 2 1 or later": "LGPL-2.1-or-later",
    "mozilla public license version 2 0": "MPL-2.0", "mpl 2 0": "MPL-2.0",
    "cc0 1 0": "CC0-1.0", "cc by 4 0": "CC-BY-4.0", "cc by sa 4 0": "CC-BY-SA-4.0", "cc by nc 4 0": "CC-BY-NC-4.0", "cc by nd 4 0": "CC-BY-ND-4.0",
    "gpl 2 0 only": "GPL-2.0", "gpl 2 0 or later": "GPL-2.0-or-later", "gpl 3 0 only": "GPL-3.0", "gpl 3 0 or later": "GPL-3.0-or-later",
    "lgpl 3 0": "LGPL-3.0", "lgpl 3 0 only": "LGPL-3.0", "lgpl 3 0 or later": "LGPL-3.0-or-later",
    "agpl 3 0": "AGPL-3.0", "agpl 3 0 only": "AGPL-3.0", "agpl 3 0 or later": "AGPL-3.0-or-later", "unlicense": "Unlicense",
}
# Which passages make up which licence; the first rule that fits is applied first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    # A full text ends with the notice that it recommends, which then grants nothing of its own.
    ("Apache-2.0", ("title:Apache-2.0", "apache-notice")),
    ("GPL-2.0", ("title:GPL-2.0", "gpl-any-later:2-older")),
    ("GPL-3.0", ("title:GPL-3.0", "gpl-any-later:3")),
    ("LGPL-2.1", ("title:LGPL-2.1", "lgpl-any-later:2.1-older")),
    ("AGPL-3.0", ("title:AGPL-3.0", "agpl-any-later:3")),
    *((name.removeprefix("title:"), (name,)) for name in PASSAGES if name.startswith("title:")),
    ("Apache-2.0", ("apache-notice",)),
    *((f"{name.split('-')[0].upper()}-{version if '.' in version else version + '.0'}-or-later", (name,))
      for name in PASSAGES if "-any-later:" in name for version in [name.split(":")[1].removesuffix("-older")]),
    ("MPL-2.0", ("mpl-notice",)),
    ("Unlicense", ("unlicense",)),
    *((licence, (f"named:{licence}",)) for licence in sorted(set(NAMES.values()))),
)

# A sentence ends at a stop before white space, or at an empty line. The stop of "v. 2.0" ends none.
END = re.compile(r"[.;:!?]+(?=\s|$)(?!(?<=\b[vV]\.)\s+\d)|\n\s*\n")
WORDS = re.compile(r"[^\W_]+")
# "License: MIT" or "SPDX-License-Identifier: MIT OR Apache-2.0", up to a stop or the end of the line.
TAG = re.compile(r"\b(?:[Ll]icen[cs]e|LICEN[CS]E)(?:-Identifier)?:[ \t]+(\S.*?)(?=[.;:!?]+\s|$)", re.MULTILINE)
# A clause that names the licence's holder is known by its words from here on.
HOLDERS = "nor the names of its contributors"
OPERATOR = re.compile(r"\s(?:OR|AND|WITH)\s", re.IGNORECASE)


def normal(text: str) -> str:
    return " ".join(WORDS.findall(text.lower()))


def _cut_passages() -> tuple[dict[str, str], dict[str, list[str]]]:
    """Identifiers by sentence, and the identifiers of each passage. A sentence that several
    passages have is named after the first."""
    known: dict[str, str] = {}
    passages = {}
    for name, text in PASSAGES.items():
        sentences = [x for x in map(normal, END.split(text)) if x]
        passages[name] = [known.setdefault(x, name if len(sentences) == 1 else f"{name}.{n}") for n, x in enumerate(sentences, 1)]
    return known, passages


KNOWN, PARTS = _cut_passages()


def known_sentences() -> dict[str, str]:
    """Identifiers by normalised sentence."""
    return KNOWN | {f"{lead} {name}": f"named:{licence}" for lead in LEADS for name, licence in NAMES.items()}


def _tag_sentences(tag: re.Match) -> str:
    """A tag as one sentence for each licence that it names; a tag without a known name as it is."""
    def name(text: str) -> str:
        return normal(text.replace("+", " or later")).removeprefix("the ")

    whole = name(tag[1])
    names = [whole] if whole in NAMES else [x for x in map(name, OPERATOR.split(tag[1])) if x in NAMES]
    return "\n\n".join(["", *(f"license {x}" for x in names), ""]) if names else tag[0]


def sentence_ids(text: str | None, known: dict[str, str]) -> list[str]:
    """The identifiers of a text's known sentences, in order. A sentence may run over several
    lines, and may start on a new line after one that lacks its stop."""
    longest = max(map(len, known)) * 2
    found = []
    for sentence in END.split(TAG.sub(_tag_sentences, text or "")):
        lines = sentence.split("\n")
        rest = ""
        match = None
        for line in reversed(lines):
            rest = f"{line} {rest}"
            if len(rest) > longest:
                break
            words = normal(rest)
            match = known.get(words[max(0, words.find(HOLDERS)) :]) or match
        if match:
            found.append(match)
    return found


def apply_rules(ids: list[str]) -> tuple[list[str], list[str]]:
    """(licences in the order of the rules, identifiers left over)."""
    rest, licences = list(ids), []
    for licence, passages in RULES:
        needed = [part for name in passages for part in PARTS.get(name, [name])]
        while True:
            at, places = 0, []
            for name in needed:
                if name not in rest[at:]:
                    break
                at = rest.index(name, at) + 1
                places.append(at - 1)
            if len(places) < len(needed):
                break
            for place in reversed(places):
                del rest[place]
            licences.append(licence)
    return list(dict.fromkeys(licences)), rest


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, texts = known_sentences(), pa.list_(pa.string())
    for batch in batches:
        ids = [sentence_ids(t.as_py(), known) for t in batch.column(1)]
        found = [apply_rules(x) if x else ([], []) for x in ids]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([f[0] for f in found], texts), pa.array(ids, texts), pa.array([f[1] for f in found], texts)],
            names=["doc_id", "licences", "sentence_ids", "leftover_ids"],
        )


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, licences, sentence_ids and leftover_ids. All lists are empty
    for a text that is NULL, empty or without a known sentence."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _scan, "doc_id long, licences array<string>, sentence_ids array<string>, leftover_ids array<string>")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states or contains."""
    return scan_licences(table(spark, base_dir, "documents"))
