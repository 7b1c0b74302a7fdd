"""Links between vectors against all pairs."""

import numpy as np
import pytest

from windvane.llm import embeddings


def plainly(rows, threshold=0.93):
    """Links and smallest reachable id of each row, from all pairs of equal label and length."""
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) and label is not None for _, label, v in rows]
    units = [np.array(v, dtype=np.float32).astype(float) / np.linalg.norm(np.array(v, dtype=np.float32).astype(float)) if g else None
             for g, (_, _, v) in zip(good, rows, strict=True)]
    links = [[j for j in range(len(rows)) if i != j and good[i] and good[j] and rows[i][1] == rows[j][1] and len(units[i]) == len(units[j])
              and units[i] @ units[j] >= threshold] for i in range(len(rows))]
    least = [r[0] for r in rows]
    for _ in rows:
        new = [min([least[i], *(least[j] for j in found)]) for i, found in enumerate(links)]
        if new == least:
            break
        least = new
    return sorted((r[0], len(found), c) for r, found, c in zip(rows, links, least, strict=True))


@pytest.mark.parametrize("small, block", [(16, 512), (0, 512), (16, 24), (0, 7)])
def test_links_equal_all_pairs(spark, monkeypatch, small, block):
    """Groups of near copies, exact copies, other labels and lengths, unusable vectors; buckets spelled out or as blocks."""
    monkeypatch.setattr(embeddings, "SMALL", small)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 32))
    made = [centres[k % 9] + rng.normal(size=32) * rng.choice([0.05, 0.2, 0.27]) for k in range(260)] + [rng.normal(size=32) for _ in range(80)]
    rows = [(i, int(i % 9 % 2), v.tolist()) for i, v in enumerate(made)] + [(900 + i, 0, made[0].tolist()) for i in range(30)]
    rows += [(990, None, made[0].tolist()), (991, 0, None), (992, 0, []), (993, 0, [0.0] * 32), (994, 0, [float("nan")] * 32),
             (995, 0, [None] * 32), (996, 0, made[0][:8].tolist()), (997, 0, made[0][:8].tolist()), (7, 1, made[0].tolist())]
    frame = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, label int, embedding array<float>, node int, key string")
    assert sorted(map(tuple, embeddings.near_vectors(frame.repartition(6)).collect())) == plainly(rows)


def test_few_unrelated_vectors_meet():
    rng = np.random.default_rng(1)
    unit = rng.normal(size=(1500, 64))
    near = unit + rng.normal(size=unit.shape) * 0.38 * np.linalg.norm(unit, axis=1, keepdims=True) / 8  # cosines around the threshold
    one, other = embeddings.bucket_numbers(unit), embeddings.bucket_numbers(near)
    meets = np.mean([(one == np.roll(one, k, axis=0)).any(axis=1).mean() for k in range(1, 200)])
    cosine = (unit * near).sum(1) / np.linalg.norm(unit, axis=1) / np.linalg.norm(near, axis=1)
    assert meets < 0.015 and (one == other).any(axis=1)[cosine >= 0.93].mean() > 0.99


def test_empty_table(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
