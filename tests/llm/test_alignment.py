"""Token groups, links and counts against a version that walks through each text."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from windvane.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def invented():
    return ["Thandednd the edshion, erntly.", "", None, " ", "  two  spaces ", "Überschüßig çà 日本語 🙂🙂", "a▁b", "<s> <|endoftext|> </s>",
            "line\n\nline\r\n\ttab", "x" * 5000, "日" * 300, "Thandednd the edshion, erntly.", "\x00 control \x7f", "é decomposed", "ﬁ ligature",
            "🜁🝰" * 700, "the end of the text " * 40]


def plainly(texts):
    """Figures and digest of each text, from tokenizers called as such and groups closed byte by byte."""
    a, b = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    # The characters that stand for bytes in the first vocabulary.
    same = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in same} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in same)}
    every = []
    for text in texts:
        groups, space = [], " " + (text or "")
        one = [(i, len(bytes(byte[c] for c in a.id_to_token(i)))) for i in a.encode(space, add_special_tokens=False).ids]
        other = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                 for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text or ""))]
        if text and b"".join(t for _, t in other) == space.encode():
            ends = [set(), set()]
            for side, lengths in enumerate(([n for _, n in one], [len(t) for _, t in other])):
                at = 0
                for n in lengths:
                    ends[side].add(at := at + n)
            borders, x, y = sorted(ends[0] & ends[1]), 0, 0
            i = j = 0
            for end in borders:
                group = ([], [])
                while x < end:
                    group[0].append(one[i][0])
                    x, i = x + one[i][1], i + 1
                while y < end:
                    group[1].append(other[j][0])
                    y, j = y + len(other[j][1]), j + 1
                groups.append(group)
        every.append(groups)
    links = [Counter((p, q) for g in groups for p in g[0] for q in g[1]) for groups in every]
    counts = Counter(pair for found in links for pair in found)
    most = {}
    for (p, _), n in counts.items():
        most[p] = max(n, most.get(p, 0))
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(found.values()),
             sum(n for pair, n in found.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in found.items()),
             hashlib.sha256(";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups).encode()).hexdigest() if groups else "")
            for groups, found in zip(every, links, strict=True)]


@pytest.mark.parametrize("frequent", [0, 40, 1 << 20])
def test_alignment_equals_the_plain_version(spark, tmp_path, frequent, monkeypatch):
    """However many pairs are looked up on the spot, the rest joins to the same figures."""
    texts = invented()
    rows = [(None if i % 4 == 0 else i // 2, t, "clash", -1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, pair string, row int").repartition(3)
    got = alignment.align_tokens(frame, *FILES, str(tmp_path), frequent).collect()
    key = lambda x: (x[0] is None, *x[1:], x[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(((r[0], *p) for r, p in zip(rows, plainly(texts), strict=True)), key=key)


def test_links_are_spelled_out_in_parts(monkeypatch):
    """A group with many links, and few links at once, give the same pairs."""
    import numpy as np
    rng = np.random.default_rng(2)
    a_group, b_group = np.sort(rng.integers(0, 5, 400)), np.sort(rng.integers(0, 5, 300))
    found = alignment.Aligned(rng.integers(0, 20, 400), rng.integers(0, 30, 300), None, None, a_group, b_group, np.array([0, 0, 1, 2, 2]))
    expected = Counter((int(found.group_doc[g]), int(p * 30 + q)) for g, p in zip(a_group, found.a) for h, q in zip(b_group, found.b) if g == h)
    for at_once, large in ((1 << 21, 1 << 30), (500, 1 << 30), (500, 10)):
        monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
        monkeypatch.setattr(alignment, "LARGE_GROUP", large)
        doc, pair, links = alignment.linked_pairs(found, 20, 30)
        assert {(int(d), int(p)): int(n) for d, p, n in zip(doc, pair, links, strict=True)} == expected


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_tokens(empty, *FILES, str(tmp_path)).count() == 0
