"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

A vector is cut into equal parts, and each part position has a small codebook
that a few rounds of k-means fit to all vectors. All distances that decide
are exact integers, so reruns and other file layouts give the same codes.

Most of them are never computed. Each part's distance to a few fixed pivots is
taken once and stored. In each round the distances from the pivots to the
current entries bound the distance from a part to an entry from below (by the
triangle inequality). The entries are tried in the order of these bounds, and
once a bound exceeds the best distance found, the rest cannot be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.words import lists
from windvane.session import bounded_broadcast, materialize
from windvane.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, PIVOTS = 8, 16, 6, 4
#: Steps of the integer grid in a unit of a component, and the largest component that the grid holds.
SCALE, LARGEST = 4096, 1 << 26
#: Vectors assigned at once.
BLOCK = 4096

Batches = Iterator[pa.RecordBatch]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances of points to others, for bounds only."""
    return np.sqrt(((points[:, None] - others[None]) ** 2).sum(axis=2).astype(np.float64))


def choose_pivots(entries: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: the first one, then again and again the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(most, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of each point (the lower one of equally near ones), its squared distance, and how
    many distances were computed."""
    of_entries = _distances(entries, pivots)
    # Stored distances are rounded; the bounds give way by more than that.
    slack = 1e-5 * (1 + to_pivots.max(axis=1, initial=0) + of_entries.max(initial=0))
    bounds = np.zeros((len(points), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - of_entries[None, :, k]), out=bounds)
    bounds = np.maximum(bounds - slack[:, None], 0) ** 2
    order = np.argsort(bounds, axis=1)
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), dtype=np.int64)
    left, computed = np.arange(len(points)), 0
    for turn in range(len(entries)):
        entry = order[left, turn]
        open_ = bounds[left, entry] <= best[left]
        left, entry = left[open_], entry[open_]
        exact = ((points[left] - entries[entry]) ** 2).sum(axis=1)
        computed += len(left)
        nearer = (exact < best[left]) | ((exact == best[left]) & (entry < found[left]))
        best[left[nearer]], found[left[nearer]] = exact[nearer], entry[nearer]
    return found, best, computed


def _assign(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row of a block, part position, the parts there, their nearest entries and squared distances."""
    parts, _, width = codebooks.shape
    for first in range(0, len(batch), BLOCK):
        block = batch.slice(first, BLOCK)
        points = _matrix(block["grid"], parts * width).astype(np.int64).reshape(-1, parts, width)
        stored = _matrix(block["to_pivots"], parts * pivots.shape[1]).astype(np.float64).reshape(len(points), parts, -1)
        for p in range(parts):
            found, errors, _ = nearest_entries(points[:, p], stored[:, p], codebooks[p], pivots[p])
            yield first, p, points[:, p], found, errors


def refine(grids: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One round of k-means: each entry becomes the mean of its parts, rounded down; unused ones stay.

    Every task adds up its own parts, so only sums, of a size that does not
    grow with the vectors, are shuffled and reach the driver.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Batches) -> Batches:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for _, p, points, found, _ in _assign(batch, codebooks, pivots):
                order = np.argsort(found, kind="stable")
                used, first = np.unique(found[order], return_index=True)
                sums[p, used, :width] += np.add.reduceat(points[order], first)
                sums[p, used, width] += np.diff(np.append(first, len(found)))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "total"])

    total = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    added = grids.mapInArrow(add_up, "at bigint, total bigint").groupBy("at").agg(F.sum("total").alias("total"))
    for row in added.collect():
        total[row["at"]] = row["total"]
    total = total.reshape(parts, entries, width + 1)
    counts = total[:, :, width:]
    return np.where(counts > 0, total[:, :, :width] // np.maximum(counts, 1), codebooks)


def encode_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every vector, and the codebooks (part x entry x component).

    Components are put on a grid of 1/4096, rounded down. ``code`` lists the
    entry of each part and ``error`` is the squared distance, in grid steps,
    between the vector and what its code stands for. The codebooks start from
    the vectors with the smallest ids. Vectors that are null or hold null or
    non-finite components are left out. A vector whose length differs from
    that of the first one or is no multiple of ``parts``, or with a component
    beyond 16,384, has a null code and error. An empty table has no codebooks.
    """
    vector = F.col("embedding")
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    grid = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    rows = embeddings.filter(F.coalesce(usable, F.lit(False))).select("vec_id", "label", grid.alias("grid"))
    fits = F.forall("grid", lambda x: F.abs(x) <= LARGEST)
    first = rows.filter(fits).orderBy(F.col("vec_id").asc_nulls_last(), "grid").limit(entries).collect()
    length = len(first[0]["grid"]) if first else 0
    if not length or length % parts:
        none = rows.select("vec_id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), dtype=np.int64)
    codebooks = np.array([r["grid"] for r in first if len(r["grid"]) == length], dtype=np.int64)
    codebooks = codebooks.reshape(len(codebooks), parts, -1).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(c) for c in codebooks])

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            points = _matrix(batch["grid"], length).reshape(len(batch), parts, -1)
            stored = np.stack([_distances(points[:, p], pivots[p]) for p in range(parts)], axis=1).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["grid"].cast(pa.list_(pa.int32())),
                                              lists(stored.ravel(), np.full(len(batch), stored[0].size))],
                                             ["vec_id", "label", "grid", "to_pivots"])

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    ids = f"vec_id {kind['vec_id']}, label {kind['label']}"
    alike = fits & (F.size("grid") == length)
    grids = materialize(rows.filter(alike).mapInArrow(measure, f"{ids}, grid array<int>, to_pivots array<float>"))
    for _ in range(rounds):
        codebooks = refine(grids, codebooks, pivots)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            codes, errors = np.zeros((len(batch), parts), dtype=np.int32), np.zeros(len(batch), dtype=np.int64)
            for at, p, _, found, squared in _assign(batch, codebooks, pivots):
                codes[at:at + len(found), p] = found
                errors[at:at + len(found)] += squared
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], lists(codes.ravel(), np.full(len(batch), parts)),
                                              pa.array(errors)], ["vec_id", "label", "code", "error"])

    coded = grids.mapInArrow(encode, f"{ids}, code array<int>, error bigint")
    return coded.unionByName(rows.filter(~alike).select("vec_id", "label"), allowMissingColumns=True), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code in hexadecimal, its error and that of its label, and a digest of the codebooks."""
    coded, codebooks = encode_vectors(read_table(spark, folder, "embeddings"))
    coded = materialize(coded)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = bounded_broadcast(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    text = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return coded.alias("v").join(labels.alias("l"), F.col("v.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
