"""License scans: known license sentences become identifiers, and ordered rules read their sequence.

A text is cut into sentences, and sentences that run over line ends also into
lines.  Each is normalised to lower-case words and looked up among the known
sentences of licenses and license notices.  The rules are then tried in order
at each place in the resulting sequence of identifiers; the first that matches
names the license and takes its sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

#: Names under which notices refer to each license (by SPDX identifier).
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "EPL-2.0"],
    "Zlib": ["zlib License", "zlib/libpng License", "Zlib"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
} | {f"{name}-{kind}": [f"{name}-{kind}"] for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for kind in ("only", "or-later")}

#: Titles above the license texts.
LICENSE_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
}

#: How notices begin before the name of the license.
NOTICE_STARTS = [
    f"{subject}{verb} under {article}"
    for subject in ("", "This work is ", "This project is ", "This program is ", "This software is ", "This code is ", "This file is ", "This content is ", "This text is ")
    for verb in ("licensed", "released", "distributed", "available", "published")
    for article in ("", "a ", "an ", "the ", "the terms of the ")
] + [f"Use of this source code is governed by {article}" for article in ("a ", "an ", "the ")] + [
    "This program and the accompanying materials are made available under the terms of the ",
    "SPDX-License-Identifier: ",
    "License: ",
]

#: Sentences of the license texts themselves and of their standard headers.
LICENSE_SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work",
}

#: GNU licenses by the clause of their headers that names them: the name there, and the versions with their SPDX identifiers.
GNU_LICENSES = {
    "gnu-gpl": ("GNU General Public License", {"2": "GPL-2.0", "3": "GPL-3.0"}),
    "gnu-library": ("GNU Library General Public License", {"2": "LGPL-2.0"}),
    "gnu-lesser": ("GNU Lesser General Public License", {"2.1": "LGPL-2.1", "3": "LGPL-3.0"}),
    "gnu-affero": ("GNU Affero General Public License", {"3": "AGPL-3.0"}),
}

#: License and the sentences that show it, in the order in which the rules are tried.
LICENSE_RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("Apache-2.0", ["apache-header"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    *((f"{license}-or-later", [clause, f"version-{version}-later"]) for clause, (_, versions) in GNU_LICENSES.items() for version, license in versions.items()),
    *((f"{license}-only", [clause, f"version-{version}"]) for clause, (_, versions) in GNU_LICENSES.items() for version, license in versions.items()),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-waiver"]),
    *((name, [f"notice-{name}"]) for name in LICENSE_NAMES),
]

_WORDS = re.compile(r"[a-z0-9]+")
#: Sentences end at a blank line or at punctuation before white space; a single letter with a point ("v. 2.0") ends none.
_SENTENCE_END = re.compile(r"(?<![ \n]\w)[.!?:;]+(?=\s|$)|\n\s*\n")
#: How notices go on after the name of the license (normalised).
_NOTICE_END = re.compile(r" (?:(?:please )?(?:see|refer to|read)|(?:as |that can be |which can be )?(?:found|described|included) in)(?: the| our)?(?: (?:accompanying|licen[sc]e|unlicense|copying|md|txt|rst))+(?: file)?(?: for .{1,60}| in .{1,60})?$| (?:which|and) (?:is available at|accompanies this distribution) ?.{0,90}$")
#: An SPDX tag with the license expression up to the end of its line, and a "License:" label at the start of a line.
_TAG = re.compile(r"(SPDX-License-Identifier):[ \t]*(.*)")
_LABEL = re.compile(r"^([^\w\n]{0,9}License):(?=[ \t])", re.IGNORECASE | re.MULTILINE)
_LATER, _EXCEPTION, _OPERATOR = re.compile(r"[+](?=\s|$)"), re.compile(r"\s+WITH\s+[\w.-]+"), re.compile(r"\s+(?:OR|AND)\s+")
_CLAUSE_NUMBER = re.compile(r"^\s*(?:\(?[0-9a-z]{1,2}[.)]|[*#/-]+)\s+")


def normalise(sentence: str) -> str:
    """Lower-case ASCII words and numbers of a sentence, without a clause number or comment sign before it."""
    return " ".join(_WORDS.findall(_CLAUSE_NUMBER.sub("", sentence).lower()))


def known_sentences() -> dict[str, list[str]]:
    """Identifiers of each known sentence by its normalised text; a sentence may join several clauses."""
    known = {f"{start}{name}": [f"notice-{license}"] for license, names in LICENSE_NAMES.items() for name in names for start in NOTICE_STARTS}
    known |= {title: [f"notice-{license}"] for license, titles in LICENSE_TITLES.items() for title in titles}
    known |= {sentence: [identifier] for identifier, sentence in LICENSE_SENTENCES.items()}
    for clause, (name, versions) in GNU_LICENSES.items():
        terms, publisher = f"you can redistribute it and/or modify it under the terms of the {name}", "as published by the Free Software Foundation"
        known[f"{terms} {publisher}"] = [clause]
        for version in versions:
            known[f"{terms} version {version} {publisher}"] = known[f"{terms} {publisher}, version {version}"] = [clause, f"version-{version}"]
            later = [f"either version {version}{of}, or {option}any later version" for of in ("", " of the License") for option in ("", "(at your option) ")]
            for end, identifier in [(f"version {version} of the License", f"version-{version}"), *((end, f"version-{version}-later") for end in later)]:
                known[end] = [identifier]
                known[f"{terms} {publisher}, {end}"] = [clause, identifier]
    return {normalise(sentence): identifiers for sentence, identifiers in known.items()}


_KNOWN = known_sentences()
#: Every known sentence holds one of these; texts without them need no cutting.
_HINT = re.compile(r"licen[sc]e|under|permission|redistribution|name of the|version|public|governed", re.IGNORECASE)
assert all(_HINT.search(sentence) for sentence in _KNOWN)


def _identifiers(sentence: str) -> list[str]:
    words = normalise(sentence)
    return _KNOWN.get(words) or _KNOWN.get(_NOTICE_END.sub("", words), [])


def _tag_sentences(tag: re.Match[str]) -> str:
    """An SPDX tag as one sentence for each license of its expression (``MIT OR Apache-2.0``), without exceptions."""
    expression = tag[2].replace("(", " ").replace(")", " ")
    licenses = _OPERATOR.split(_EXCEPTION.sub("", _LATER.sub("-or-later", expression)))
    return "\n\n" + "".join(f"{tag[1]} {license}\n\n" for license in licenses)


def sentence_sequence(text: str | None) -> list[str]:
    """Identifiers of the known sentences of a text, in order."""
    if not text or not _HINT.search(text):
        return []
    found = []
    # A colon ends a sentence, but not the label before a license's name.
    text = _LABEL.sub(r"\1", _TAG.sub(_tag_sentences, text))
    for sentence in _SENTENCE_END.split(text):
        if not _HINT.search(sentence):
            continue
        found += _identifiers(sentence) or [identifier for line in sentence.split("\n") for identifier in _identifiers(line)]
    return found


def match_rules(sequence: list[str]) -> list[str]:
    """Licenses that the rules read from a sequence of identifiers, in order, repeats included."""
    licenses, at = [], 0
    while at < len(sequence):
        for license, rule in LICENSE_RULES:
            if sequence[at : at + len(rule)] == rule:
                licenses.append(license)
                at += len(rule)
                break
        else:
            at += 1
    return licenses


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licenses named in each row of ``documents`` (doc_id, text).

    Returns doc_id, licenses (distinct, in order of appearance) and
    sentence_ids (all recognised sentences).  NULL and empty texts have
    neither; each row is read by itself, so repeated rows, NULL ids and other
    columns make no difference.
    """
    ship_package(documents.sparkSession)
    schema = "doc_id long, licenses array<string>, sentence_ids array<string>"
    strings = pa.list_(pa.string())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [sentence_sequence(text.as_py()) for text in batch.column(1)]
            licenses = [list(dict.fromkeys(match_rules(s))) for s in sequences]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(licenses, strings), pa.array(sequences, strings)], ["doc_id", "licenses", "sentence_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
