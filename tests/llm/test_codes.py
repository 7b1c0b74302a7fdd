"""Vector codes against a plain version that computes every distance."""

import numpy as np
import pytest

from windvane.llm import codes

rng = np.random.default_rng(4)
SCHEMA = "vec_id long, label int, embedding array<float>, code string, grid int"


def plainly(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks of (id, vector) pairs, with all distances."""
    grid = np.array([np.floor(4096 * np.array(v, dtype=np.float32).astype(float)).astype(int) for _, v in sorted(vectors)])
    grid = grid.reshape(len(grid), parts, -1)
    books = grid[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squared = ((grid[:, :, None] - books[None]) ** 2).sum(3)
        found = squared.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in set(found[:, p]):
                    mine = grid[found[:, p] == e, p]
                    books[p, e] = mine.sum(0) // len(mine)
    return found, squared.min(2).sum(1), books


@pytest.mark.parametrize("count", [1, 5, 700])
def test_codes_equal_those_of_all_distances(spark, count):
    made = rng.normal(size=(count, 24)).round(1)  # coarse values give equally near entries
    vectors = [(int(i), v.tolist()) for i, v in zip(rng.permutation(count) * 3, made, strict=True)]
    odd = [(-5, None), (-4, [1.0, None] * 12), (-3, [float("nan")] * 24), (-2, [float("-inf")] * 24)]
    other = [(9_000, [0.5] * 16), (9_001, [1e9] * 24), (9_002, [])]
    rows = [(i, None if i % 2 else 1, v, "clash", 0) for i, v in vectors + odd + other]
    coded, books = codes.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    found, errors, expected = plainly(vectors)
    assert (books == expected).all()
    assert [got.pop(i) for i, _ in sorted(vectors)] == [(c.tolist(), e) for c, e in zip(found, errors, strict=True)]
    assert got == {i: (None, None) for i, _ in other}


def test_bounds_spare_distances():
    """Points in groups, as codebooks find them: far entries are ruled out by the pivots."""
    entries = rng.integers(-4000, 4000, (16, 8))
    points = entries[rng.integers(0, 16, 2000)] + rng.integers(-200, 200, (2000, 8))
    pivots = codes.choose_pivots(entries)
    found, best, computed = codes.nearest_entries(points, codes._distances(points, pivots), entries, pivots)
    squared = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (found == squared.argmin(1)).all() and (best == squared.min(1)).all()
    assert computed < squared.size / 4


def test_query_columns(spark, tmp_path):
    rows = [(i, i % 3 or None, rng.normal(size=16).tolist()) for i in range(40)] + [(40, 1, None)] + [(3, None, [0.25] * 16)] * 2
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = codes.vector_codes(spark, str(tmp_path)).toPandas()
    labels = dict((r[0], r[1]) for r in rows)
    assert len(got) == 42 and got["code"].str.fullmatch("(0[0-9a-f]){8}").all() and got["codebooks_sha256"].nunique() == 1
    groups = got.groupby(got["vec_id"].map(lambda i: labels[i] or 0))
    assert (groups["error"].sum() == groups["label_error"].first()).all()


def test_empty_table(spark):
    coded, books = codes.encode_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0
