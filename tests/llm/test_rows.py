"""Operators on documents whose ids are missing or shared, with repeated rows and columns of clashing names."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from windvane.llm import decontaminate, licenses, lines, mixing, near_duplicates, quality, substrings

rng = np.random.default_rng(21)
WORDS = [f"v{i}" for i in range(500)]


def some(n):
    return " ".join(rng.choice(WORDS, n))


def invented():
    base, shared, item = some(90), some(45), some(20)
    near = base.split()
    near[44] = "changed"
    rows = [(5, base), (5, some(20)), (6, " ".join(near)), (None, some(20)), (None, some(20)), (None, base + " end"),
            (7, some(10) + " " + shared), (7, "short"), (None, shared + " " + some(12)), (8, some(60)), (8, "none of it here"), (9, some(50)), (9, None),
            (None, None), (None, ""), (10, item + " " + some(10)), (10, some(3)), (None, item + " " + some(10)),
            (11, "a\nb\nc\nd"), (11, "x\ny\nz"), (12, "a\nb\nc\nd\ne"), (None, "q\nr\ns"), (12, "q\nr\ns\nt")]
    return rows + [rows[9]] * 3 + [rows[3]] * 2, item


ROWS, ITEM = invented()


@pytest.fixture(scope="module")
def documents(spark):
    made = [(i, text, f"s{(i or 0) % 2}", "clash", 1, 2, 3) for i, text in ROWS]
    schema = "doc_id long, text string, source string, key string, size int, row int, n_words int"
    return spark.createDataFrame(made, schema).repartition(5).cache()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages(documents):
    counts = Counter(tuple(w[k:k + 35]) for w in (split(t) for _, t in ROWS) for k in range(len(w) - 34))
    expected = Counter()
    for i, text in ROWS:
        w = split(text)
        gone = {p for k in range(len(w) - 34) if counts[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        expected[i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)] += 1
    assert Counter(map(tuple, substrings.drop_repeated_passages(documents).collect())) == expected


def test_near_duplicates(documents):
    sets = [frozenset(tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))) if w else frozenset()
            for w in (split((t or "").lower()) for _, t in ROWS)]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((ROWS[i][0] for i, h in enumerate(group) if h == g and ROWS[i][0] is not None), default=None) for g in group}
    expected = Counter((i, len(s), least[g]) for (i, _), s, g in zip(ROWS, sets, group, strict=True))
    assert Counter(map(tuple, near_duplicates.near_duplicates(documents, 3, 85).collect())) == expected
    assert expected[6, 88, 5] == 1


def test_contamination(spark, documents):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    item = ITEM.split()
    windows = {tuple(item[k:k + 13]) for k in range(8)}
    expected = Counter()
    for i, text in ROWS:
        w = re.findall("[a-z0-9]+", (text or "").lower())
        hit = {p for k in range(len(w) - 12) if tuple(w[k:k + 13]) in windows for p in range(k, k + 13)}
        expected[i, len(w), len(hit), ("1",) if hit else ()] += 1
    got = decontaminate.contamination(documents, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == expected


def test_lines(documents):
    """A window stays where its document comes first: those without an id, then by id."""
    first = {}
    order = sorted({(i is not None, i or 0, t) for i, t in ROWS if t}, key=lambda x: x[:2])
    for named, i, text in order:
        got = text.split("\n")
        for k in range(len(got) - 2):
            first.setdefault(tuple(got[k:k + 3]), (named, i, text, k))
    expected = Counter()
    for i, text in ROWS:
        got = text.split("\n") if text is not None else []
        gone = {p for k in range(len(got) - 2) if first[tuple(got[k:k + 3])] != (i is not None, i or 0, text, k) for p in range(k, k + 3)}
        expected[i, None if text is None else "\n".join(x for p, x in enumerate(got) if p not in gone), len(got), len(gone)] += 1
    got = lines.drop_repeated_lines(documents).collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_removed) for r in got) == expected


def test_long_texts_lose_lines_quickly(spark):
    text = "\n".join(f"line {i}" for i in range(200_000))
    got = lines.drop_repeated_lines(spark.createDataFrame([(1, text), (2, "new\n" + text)], "doc_id long, text string"))
    assert {(r.doc_id, r.n_removed) for r in got.collect()} == {(1, 0), (2, 200_000)}


def test_mix_depends_on_the_rows_alone(spark, documents):
    """However the rows are stored, equal ones included, the mix takes the same and meets its targets."""
    many = spark.createDataFrame([(None if i % 7 == 0 else i // 3, some(i % 23), f"s{i % 4}") for i in range(900)], "doc_id long, text string, source string")
    many = many.union(many.filter("doc_id < 20")).union(many.filter("doc_id < 20")).union(documents.select("doc_id", "text", "source"))
    mixes = [Counter(map(tuple, mixing.mix_sources(many.repartition(n)).collect())) for n in (1, 8)]
    assert mixes[0] == mixes[1] and sum(mixes[0].values()) == many.count()
    for source in {row[1] for row in mixes[0]}:
        mine = [(row, n) for row, n in mixes[0].items() if row[1] == source]
        assert abs(sum(row[5] * n for row, n in mine) - mine[0][0][4]) <= 1
        assert all(row[5] <= 2 * row[2] for row, _ in mine)


def test_spacing_does_not_hide_a_licence(spark):
    wide = licenses.SENTENCES["mit-grant"].replace(" ", " " * 30)
    text = wide + "\n\n" + licenses.SENTENCES["mit-condition"].replace(" ", "\n *      ")
    got = licenses.scan_licenses(spark.createDataFrame([(1, text), (1, text), (None, "x" * 200_000)], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.licenses) for r in got.collect()) == [(0, []), (1, ["MIT"]), (1, ["MIT"])]


def test_quality_learns_from_all_of_a_text(spark):
    """Invented texts that differ in the middle only, far from what a few fixed places would show."""
    middle = lambda bad: "%%$$ ## " * 40 if bad else some(70)
    texts = [some(400) + " " + middle(i % 2) + " " + some(400) for i in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    network = quality.fit_quality(frame, labels, F.col("doc_id") < 200)
    scored = quality.score_quality(frame.union(spark.createDataFrame([(900, None), (901, "")], frame.schema)), network).collect()
    score = {r.doc_id: r.score for r in scored}
    good, bad = ([score[i] for i in range(200, 300) if i % 2 == k] for k in (0, 1))
    assert np.mean([g > b for g in good for b in bad]) > 0.95 and score[900] == score[901] and 0 <= score[900] <= 1
