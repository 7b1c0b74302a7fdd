"""The corpus operators on small invented rows, against brute-force versions."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from windvane.llm import decontaminate, embeddings, licenses, lines, mixing, near_duplicates, quality, substrings, toxicity, urls

rng = np.random.default_rng(3)
VOCABULARY = [f"w{i}" for i in range(400)]


def words(n):
    return list(rng.choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, a shared passage, odd and empty texts."""
    base, passage = words(120), words(60)
    near = [base[:50] + ["changed"] + base[51:] for _ in range(2)] + [["new", *base]]
    made = [" ".join(base), " ".join(base), *map(" ".join, near), None, "", "  \t\n ", "one", "one two",
            "x " * 300, " ".join(words(30) + passage + words(30)), " ".join(passage + words(200)),
            "é ü ß " * 20, "a\nb\nc\nd", "z\na\nb\nc\nd\ne", " ".join(words(20_000))]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id string").cache()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages(documents, texts):
    counts = Counter(tuple(w[k:k + 35]) for w in map(split, texts.values()) for k in range(len(w) - 34))
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(documents).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        w = split(text)
        gone = {p for k in range(len(w) - 34) if counts[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept == " ".join(x for p, x in enumerate(w) if p not in gone)


def test_near_duplicates(documents, texts):
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
            for i, w in ((i, split((t or "").lower())) for i, t in texts.items())}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents, 3, 85).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_lines(documents):
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents).collect()}
    assert got[14].text == "a\nb\nc\nd" and got[14].n_removed == 0
    assert got[15].text == "z\ne" and got[15].n_removed == 4
    assert got[5].text is None and got[5].n_lines == 0


def test_contamination(spark, documents, texts):
    long = split(texts[11])[30:60]
    items = spark.createDataFrame([(1, " ".join(long)), (2, "ONE two"), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination(documents, items).collect()}
    assert (got[11].n_hit, got[11]["items"]) == (30, ["1"])
    assert (got[12].n_hit, got[12]["items"]) == (30, ["1"])
    assert (got[9].n_hit, got[9]["items"]) == (2, ["2"])
    assert (got[5].n_words, got[5].n_hit, got[0].n_hit) == (0, 0, 0)


def test_mix_meets_its_targets(documents, texts):
    got = mixing.mix_sources(documents).toPandas()
    assert len(got) == len(texts) and (got["taken"] <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by["taken"] - by["target"]).abs().max() <= 1
    assert by["target"].sum() == pytest.approx(1.5 * got["size"].sum())


def test_licences(spark):
    rows = [(1, "Some words\nLicensed under the Apache License, Version 2.0."), (2, None), (3, "no licence here."),
            (4, licenses.SENTENCES["mit-grant"] + "\n\n" + licenses.SENTENCES["mit-condition"]),
            (5, licenses.SENTENCES["mit-condition"] + " " + licenses.SENTENCES["mit-grant"])]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.licenses for r in got.collect()} == {1: ["Apache-2.0"], 2: [], 3: [], 4: ["MIT"], 5: []}


def test_mix_keeps_all_rows_without_an_id(spark):
    rows = spark.range(150_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    got = mixing.mix_sources(rows).agg(F.count("*").alias("n"), F.sum("taken").alias("taken"), F.max("taken").alias("most")).first()
    assert (got.n, got.taken, got.most) == (150_000, 675_000, 6)


def test_pipeline_counts_every_row_once(spark, tmp_path):
    """Invented documents: two without an id, and one row that stands there three times."""
    made = [" ".join(words(100)) for _ in range(6)]
    rows = [(7, made[0])] * 3 + [(None, made[1]), (None, made[2]), (None, made[3]), (4, made[3]), (5, made[4]), (6, made[5])]
    spark.createDataFrame([(i, t, "en", "s", len(t), 1, 2, 3, 4, 5, "k") for i, t in rows], "doc_id long, text string, lang string, "
                          "source string, n_chars long, size int, taken int, row_id int, n_lines int, copy int, component string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "nothing of this")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.words for r in got) == 900
    assert {(r.size, r.taken, r.row_id, r.n_lines, r.component) for r in got} == {(1, 2, 3, 4, "k")}
    ids = {r.text: r.doc_id for r in got if r.words == 100}
    assert ids == dict(zip(made, [7, None, None, 4, 5, 6], strict=True))
    assert len({(r.text, r.copy) for r in got}) == len(got)


#: Standard notices, by the licence they declare.
NOTICES = [
    ("MIT", """MIT License

Copyright (c) 2020 X

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""),
    ("Apache-2.0", """Copyright 2020 X

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-3.0-or-later", """Copyright (C) 2020 X

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""),
    ("GPL-2.0-or-later", """X is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""),
    ("LGPL-2.1-or-later", """X is free software; you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation; either version 2.1 of the License, or
(at your option) any later version."""),
    ("LGPL-3.0-or-later", """X is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("AGPL-3.0-or-later", """X is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("GPL-2.0-only", """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; version 2."""),
    ("BSD-2-Clause", """Copyright (c) 2020, X

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""),
    ("BSD-3-Clause", """Copyright (c) 2020, X Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of X Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("ISC", """Copyright (c) 2020 X

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/

SPDX-License-Identifier: EPL-2.0"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means."""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty."""),
]


def test_standard_notices(spark):
    """Every notice is found as it stands and in the comments of several languages; so is every rule's own text."""
    cases = [(name, "\n".join(mark + line for line in text.split("\n"))) for name, text in NOTICES
             for mark in ("", "# ", " * ", "// ", "dnl ", "    ;; ")]
    # Titles, which have no full stop, stand in a paragraph of their own.
    cases += [(name, "X\n" + "".join(text + (" " if text[-1] in ".:;" else "\n\n") for text in
                                     (licenses.SENTENCES[step] for step in steps if step[0] != "!"))) for name, steps in licenses.RULES]
    # Broken before every word, a sentence is still one.
    cases += [(name, re.sub(r" (?=\w)", "\n", text)) for name, text in cases[-len(licenses.RULES):]]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(rows).collect()}
    assert [(text, got[i]) for i, (name, text) in enumerate(cases) if got[i] != [name]] == []


def test_urls(spark):
    rows = [(1, "https://A.example.ORG/es/1?x"), (2, "http://a.org/x"), (3, "http://b.com/de/#f"), (4, None), (5, "nothing"),
            (6, "http://example.org/en/12"), (7, "http://notexample.org/es/1")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [got[i].verdict for i in (2, 3, 6, 7)] == ["allow", "block", "block", "allow"]
    assert [(got[i].host, got[i].path, got[i].rule) for i in (4, 5)] == [("", "", None)] * 2


def test_vectors(spark):
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.05 * rng.normal(size=16)).astype(np.float32).tolist(), i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, None, 0), (62, [0.0] * 16, 0), (63, [float("nan")] * 16, 0), (64, rows[0][1], None)]
    got = {r.vec_id: r for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    for i, vector, label in rows:
        near = [j for j, other, same in rows[:61] if i < 61 and j != i and same == label
                and np.dot(vector, other) / np.linalg.norm(vector) / np.linalg.norm(other) >= 0.93]
        assert (got[i].n_links, got[i].component_id) == (len(near), min([i, *near]))


def test_classifiers_learn(spark):
    """Made-up texts: shouting is of poor quality, one invented insult is toxic."""
    made = []
    for i in range(300):
        w = words(60)
        made.append((i, " ".join(w).upper() + "!!" if i % 3 == 0 else " ".join(w + ["blorgish"] * (i % 4 == 1)),
                     int(i % 3 != 0), int(i % 3 != 0 and i % 4 == 1)))
    table = spark.createDataFrame(made, "doc_id long, text string, quality int, toxic int")
    labels, docs = table.select("doc_id", "quality", "toxic"), table.select("doc_id", "text")
    learned = F.col("doc_id") < 200
    good = quality.score_quality(docs, quality.fit_quality(docs, labels, learned)).join(labels, "doc_id").toPandas()
    assert ((good["score"] >= 0.5) == good["quality"])[good["doc_id"] >= 200].mean() > 0.95
    toxic = toxicity.score_toxicity(docs, labels, learned).join(labels, "doc_id").toPandas()
    assert ((toxic["score"] >= 0.7) == toxic["toxic"])[toxic["doc_id"] >= 200].mean() > 0.95


def test_rare_words_find_their_examples(spark):
    """Made-up texts: the insults of three toxic examples are too rare to be marked, yet a copy finds them."""
    made = [(i, " ".join(words(30)), 0) for i in range(300)] + [(i, " ".join(words(30) + ["blorgish"]), 1) for i in range(300, 360)]
    made += [(i, "zorgle fnabbit quumph", 1) for i in (360, 361, 362)]
    table = spark.createDataFrame([*made, (363, "zorgle fnabbit quumph", None), (364, None, None), (365, "unseen", None)],
                                  "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.lit(True)).collect()}
    assert got[363].evidence == [360, 361, 362] and got[363].score > 0.7
    assert [(got[i].evidence, got[i].score < 0.2) for i in (364, 365)] == [([], True)] * 2


def test_nearest_examples_equal_a_full_search():
    import pandas as pd
    idf = 1 + rng.random(40)
    made = [np.sort(rng.choice(40, rng.integers(1, 8), replace=False)) for _ in range(500)]
    index = toxicity.ExampleIndex.build(pd.DataFrame({"doc_id": range(500), "label": 0, "terms": made,
                                                      "counts": [np.ones(len(t), int) for t in made]}), idf)
    full = np.zeros((500, 40))
    for i, t in enumerate(made):
        full[i, t] = index.unit(t, np.ones(len(t)))
    for t in made[:50]:
        query = np.zeros(40)
        query[t] = index.unit(t, np.ones(len(t)))
        _, cosines = index.nearest(t, np.ones(len(t)))
        assert np.allclose(cosines, np.sort(full @ query)[::-1][:toxicity.NEIGHBOURS])


@pytest.mark.parametrize("job", [
    lines.drop_repeated_lines, near_duplicates.near_duplicates, substrings.drop_repeated_passages, mixing.mix_sources,
    licenses.scan_licenses, lambda d: decontaminate.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables(documents, job):
    assert job(documents.limit(0)).count() == 0
