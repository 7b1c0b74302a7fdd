"""Licences named in documents, recognized sentence by sentence.

A text is cut into sentences, which are normalized (lower case, only letters
and digits, single spaces) and looked up among known licence sentences. Each
licence rule is an ordered sequence of sentence identifiers; it applies where
the recognized sentences of a document hold that sequence without another
licence sentence in between.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.sources.tables import read_table

#: Sentences of common licence notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-condition": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "gpl3-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "gpl2-text": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change "
                 "free software--to make sure the software is free for all its users.",
    "lgpl21-text": "This license, the Lesser General Public License, applies to some specially designated software "
                   "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
    "lgpl3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
                  "version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "agpl3-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of "
                  "works, specifically designed to ensure cooperation with the community in the case of network server "
                  "software.",
    "apache-text": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
                   "Sections 1 through 9 of this document.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this "
                 "software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.",
    "isc-and-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
                     "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                     "all copies.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-text": "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in "
                 "Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in "
                 "each case including portions thereof.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "unlicense-use": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                     "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
                     "means.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted.",
    "epl1-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License v1.0 which accompanies this distribution, and is available at "
                   "http://www.eclipse.org/legal/epl-v10.html",
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl2-http-notice": "This program and the accompanying materials are made available under the terms of the Eclipse "
                        "Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl-text": "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\").",
    "cc0-notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                  "neighboring rights to this software to the public domain worldwide.",
    "cc0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
                "Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an "
                "original work of authorship and/or a database (each, a \"Work\").",
}

#: Licence and the sentences, in order, that declare it; one after "!" must not follow. A licence may have several rules.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-grant", "apache-condition"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("Apache-2.0", ["apache-text"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "!bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("0BSD", ["0bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-and-grant"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-text"]),
    ("EPL-1.0", ["epl1-notice"]),
    ("EPL-1.0", ["epl1-title", "epl-text"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("EPL-2.0", ["epl2-http-notice"]),
    ("EPL-2.0", ["epl2-title", "epl-text"]),
    ("Unlicense", ["unlicense-grant", "unlicense-use"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-text"]),
    # The full GNU texts end with a notice that allows later versions.
    ("GPL-2.0-or-later", ["gpl2-text"]),
    ("GPL-3.0-or-later", ["gpl3-text"]),
    ("LGPL-2.1-or-later", ["lgpl21-text"]),
    ("LGPL-3.0-or-later", ["lgpl3-text"]),
    ("AGPL-3.0-or-later", ["agpl3-text"]),
]

for _short, _name, _version in [
        ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
        ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]:
    _number, _id = _version.removesuffix(".0"), f"{_short.lower()}{_version.removesuffix('.0').replace('.', '')}"
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _by = "as published by the Free Software Foundation"
    for _step, _text, _which in [
            ("grant", f"{_terms} {_by}, either version {_number} of the License, or (at your option) any later version.", "or-later"),
            ("only-grant", f"{_terms} {_by}, version {_number}.", "only"),
            ("only-license-grant", f"{_terms} {_by}, version {_number} of the License.", "only"),
            ("only-version-grant", f"{_terms} version {_number} {_by}.", "only")]:
        SENTENCES[f"{_id}-{_step}"] = _text
        RULES.append((f"{_short}-{_version}-{_which}", [f"{_id}-{_step}"]))

for _kind, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    SENTENCES[f"cc-{_kind.lower()}-work"] = f"This work is licensed under a Creative Commons {_name} 4.0 International License."
    SENTENCES.setdefault(f"cc-{_kind.lower()}-notice", f"Licensed under CC {_kind} 4.0.")
    RULES += [(f"CC-{_kind}-4.0", [f"cc-{_kind.lower()}-{_step}"]) for _step in ("work", "notice")
              if (f"CC-{_kind}-4.0", [f"cc-{_kind.lower()}-{_step}"]) not in RULES]

#: A sentence ends at a full stop, colon or semicolon before white space, or at an empty line. Other line breaks are spaces.
#: "v. 2.0" and the version after "Foundation;" belong to their sentence; the names in BSD notices vary, and end one.
SENTENCE_END = r"(?<=[.:;!?])(?<!\bv\.)(?<!Foundation;)\s+|\n\s*\n|\s+(?=nor\s+the\s+names\s+of\s+its\s+contributors\b)"
#: What comments, quotes and lists put before the first letter or digit of a line.
LINE_MARKS = r"(?m)^[^\p{L}\p{N}\n]+(?:(?:dnl|REM)\b[^\p{L}\p{N}\n]*)?|^(?:dnl|REM)\b[^\p{L}\p{N}\n]*"


def sentence_end(sentences: dict[str, str]) -> str:
    """The pattern between sentences; one also ends where a known sentence begins the next line."""
    known = sorted({r"\W+".join(re.findall(r"\w+", text)) for text in sentences.values()})
    return SENTENCE_END + r"|\n\s*(?=(?i:" + "|".join(known) + r")\b)"


def sentence_parts(sentences: dict[str, str]) -> tuple[dict[str, str], dict[str, list[str]]]:
    """Identifiers by normalized text, and for each known sentence the identifiers it is made of.

    Known sentences are cut like the texts. One with a colon or semicolon
    inside has several parts, numbered from 1; equal parts share the first
    identifier.
    """
    known, parts = {}, {}
    for name, text in sentences.items():
        cut = [" ".join(re.findall(r"[^\W_]+", part.lower())) for part in re.split(sentence_end(sentences), text)]
        cut = [part for part in cut if part]
        parts[name] = [known.setdefault(part, name if len(cut) == 1 else f"{name}-{number}")
                       for number, part in enumerate(cut, 1)]
    return known, parts


def rule_pattern(steps: list[str], parts: dict[str, list[str]]) -> str:
    """The pattern of a rule in the identifiers of a text's sentences, each between bars."""
    return r"\|" + "".join(
        rf"(?!{r'\|'.join(parts[step[1:]])}\|)" if step.startswith("!") else "".join(rf"{part}\|" for part in parts[step])
        for step in steps)


def normalized(text: str | Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def scan_licenses(documents: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Per document: ``doc_id, licenses, sentences``.

    ``licenses`` lists the licences whose rules apply, in alphabetic order;
    ``sentences`` the recognized licence sentences in text order, each with
    its number in the text, as evidence. Both are empty for null and empty
    texts and for texts without such sentences. A notice split over lines is
    recognized, also in source comments; one that starts in the middle of a
    sentence is not. Repeated rows come back repeated.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    names, parts = sentence_parts(sentences)
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    numbered = F.transform(F.split(F.regexp_replace("text", LINE_MARKS, ""), sentence_end(sentences)), lambda s, i: F.struct(
        i.alias("number"), F.element_at(known, normalized(s)).alias("sentence")))
    found = F.coalesce(F.filter(numbered, lambda s: s["sentence"].isNotNull()), F.array().cast(
        "array<struct<number:int,sentence:string>>"))
    order = F.concat(F.lit("|"), F.array_join(F.col("sentences")["sentence"], "|"), F.lit("|"))
    applied = [F.when(F.rlike(order, F.lit(rule_pattern(steps, parts))), F.lit(name)) for name, steps in rules]
    return documents.select("doc_id", found.alias("sentences")).select(
        "doc_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*applied)))).alias("licenses"), "sentences")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: ``doc_id, licenses, sentences``."""
    return scan_licenses(read_table(spark, folder, "documents"))
