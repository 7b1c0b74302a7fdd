"""Near-duplicate vectors by p-stable hashing, confirmed by their exact cosine.

Unit vectors are projected on random directions and the projections rounded
to a grid; twelve of them together name a bucket. Vectors a small Euclidean
distance apart share most projections: 50 independent tables of buckets miss a
pair at the threshold once in 2,000 times, and closer pairs hardly ever, while
one in 100 pairs of unrelated vectors meets at all. The pairs of small buckets
are compared together. In a large bucket all vectors meet in one matrix
product; it is split into blocks that meet two by two, so no task holds more
than two blocks, and its links are summed up on the spot, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.words import lists, mix
from windvane.operators.graph import connected_components
from windvane.session import materialize
from windvane.sources.tables import read_table

TABLES, PROJECTIONS, GRID = 50, 12, 2.0
#: Vectors of a bucket that are compared at once, and those up to which a bucket's pairs are spelled out.
BLOCK, SMALL = 512, 16
#: Steps that components are rounded to before they are projected, so that sums are exact in any order.
STEPS = float(1 << 20)

Batches = Iterator[pa.RecordBatch]


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """Vectors x tables: the bucket of each vector in each table. It depends on the vector alone, not on its neighbours here."""
    rng = np.random.default_rng(vectors.shape[1])
    directions = np.round(rng.normal(size=(vectors.shape[1], TABLES * PROJECTIONS)) * STEPS)
    unit = np.round(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * STEPS)
    cells = np.floor(unit @ directions / (STEPS * STEPS * GRID) + rng.random(TABLES * PROJECTIONS)).astype(np.int64).astype(np.uint64)
    cells = cells.reshape(len(vectors), TABLES, PROJECTIONS)
    hashed = np.repeat(np.arange(TABLES, dtype=np.uint64)[None], len(vectors), axis=0)
    for k in range(PROJECTIONS):
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
    return hashed


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _bucketed(batches: Batches) -> Batches:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            buckets = bucket_numbers(_matrix(part["embedding"], length).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["label"], pa.array(np.full(len(part), length, np.int32)),
                 lists(buckets.ravel().view(np.int64), np.full(len(part), TABLES))], ["node", "label", "length", "buckets"])


def _met_before(one: np.ndarray, other: np.ndarray, vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the pairs (one, other) of rows of ``vectors`` also share a bucket of a table before the given one."""
    used, at = np.unique(np.concatenate([one, other]), return_inverse=True)
    buckets = bucket_numbers(vectors[used]) if len(used) else np.zeros((0, TABLES), np.uint64)
    first, second = at[:len(one)], at[len(one):]
    met = np.zeros(len(one), dtype=bool)
    for t in range(int(table.max(initial=0))):
        met |= (buckets[first, t] == buckets[second, t]) & (t < table)
    return met


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each vertex of a small symmetric matrix of links, the first vertex it is connected with."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root[None], len(root)).min(axis=1, initial=len(root)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _links_of(group: pa.RecordBatch, threshold: float) -> pa.RecordBatch | None:
    """Links inside one block or between two: per vector its linked copies and one vector it is connected with."""
    vectors = _matrix(group["embedding"], len(group["embedding"][0])).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    linked = (vectors @ vectors.T) / (norms[:, None] * norms) >= threshold
    np.fill_diagonal(linked, False)
    block = group["block"].to_numpy()
    if group["two"][0].as_py():  # pairs within a block meet elsewhere
        linked &= block[:, None] != block
    # A pair counts in the first table that brings it together.
    one, other = np.nonzero(linked)
    earlier = _met_before(one, other, vectors, np.full(len(one), group["table"][0].as_py()))
    linked[one[earlier], other[earlier]] = False
    found = linked.any(axis=1)
    if not found.any():
        return None
    node, links = group["node"], linked @ group["copies"].to_numpy()
    return pa.RecordBatch.from_arrays([node.filter(pa.array(found)), pa.array(links[found]),
                                       node.take(pa.array(_roots(linked)[found]))], ["node", "links", "to"])


def _links_of_small(rows: pa.RecordBatch, ends: np.ndarray, threshold: float) -> Batches:
    """The same for many small groups of one vector length, one behind the other; ``ends`` has the end of each row's group."""
    vectors = _matrix(rows["embedding"], len(rows["embedding"][0])).astype(np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    later = ends - 1 - np.arange(len(rows))
    one = np.repeat(np.arange(len(rows)), later)
    other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(later) - later, later)
    linked = np.concatenate([np.zeros(0, bool), *[np.einsum("ij,ij->i", unit[one[i:i + (1 << 15)]], unit[other[i:i + (1 << 15)]]) >= threshold
                                                 for i in range(0, len(one), 1 << 15)]])
    one, other = one[linked], other[linked]
    new = ~_met_before(one, other, vectors, rows["table"].to_numpy()[one])
    a, b = np.concatenate([one[new], other[new]]), np.concatenate([other[new], one[new]])
    yield pa.RecordBatch.from_arrays([rows["node"].take(pa.array(a)), pa.array(rows["copies"].to_numpy()[b]), rows["node"].take(pa.array(b))],
                                     ["node", "links", "to"])


def _compared(threshold: float):
    """Rows sorted by ``meeting`` to the links inside each meeting."""
    def links(rows: pa.RecordBatch) -> Batches:
        ids, lengths = rows["meeting"].to_numpy(), rows["embedding"].value_lengths().to_numpy()
        borders = np.append(np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])), len(rows))
        sizes = np.diff(borders)
        small = np.repeat((sizes <= SMALL) & (rows["blocks"].to_numpy()[borders[:-1]] == 1), sizes)
        for length in np.unique(lengths[small]):
            chosen = small & (lengths == length)
            ends = np.cumsum(chosen)[np.repeat(borders[1:], sizes) - 1]
            yield from _links_of_small(rows.filter(pa.array(chosen)), ends[chosen], threshold)
        for first, last in zip(borders[:-1], borders[1:], strict=True):
            if not small[first] and last - first > 1 and (found := _links_of(rows.slice(first, last - first), threshold)):
                yield found

    def run(batches: Batches) -> Batches:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            ids = rest["meeting"].to_numpy()
            last = int(np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))[-1]) if len(rest) else 0
            if last:  # the last meeting may go on in the next batch
                yield from links(rest.slice(0, last))
                rest = rest.slice(last)
        if rest is not None and len(rest):
            yield from links(rest)
    return run


def near_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of one label: ``vec_id, n_links, component_id``.

    Vectors are linked from a cosine of ``threshold`` on. ``n_links`` counts
    the other vectors linked directly and ``component_id`` is the smallest id
    reachable. Vectors that are null, empty or zero, hold a null, NaN or
    infinite component, or have a null label are linked with nothing; vectors
    of different lengths are not compared. Equal vectors are compared once
    and counted as often as they occur. Rows without an id and rows that share
    one are vectors of their own.
    """
    vector = F.col("embedding")
    usable = F.col("label").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & \
        F.exists(vector, lambda x: x != 0)
    key = F.when(usable, F.struct("label", F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")))
    keyed = embeddings.select("vec_id", key.alias("key"), "embedding")
    distinct = keyed.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    # Written with the vectors, their numbers stay the same for every later step.
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    label = embeddings.schema["label"].dataType.simpleString()
    placed = materialize(distinct.select("node", "key.label", "embedding").mapInArrow(
        _bucketed, f"node bigint, label {label}, length int, buckets array<bigint>")).select(
            "label", "length", "node", F.posexplode("buckets").alias("table", "bucket"))
    place = ["label", "length", "table", "bucket"]
    shared = placed.groupBy(place).agg(F.count("*").alias("n")).filter("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    # Each vector goes to every pair of blocks that its own block is part of.
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, "block").alias("low"), F.greatest(i, "block").alias("high")))
    groups = (placed.join(shared, place).withColumn("block", mine).withColumn("meeting", F.explode(meetings))
              .select("node", "table", "block", "blocks", (F.col("meeting.low") < F.col("meeting.high")).alias("two"),
                      F.xxhash64(*place, "meeting").alias("meeting"))
              .join(distinct.select("node", "copies", "embedding"), "node"))
    found = materialize(groups.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        _compared(threshold), "node bigint, links bigint, to bigint"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    linked = materialize(distinct.select("node", "least").join(components, "node"))
    linked = linked.join(linked.groupBy("component").agg(F.min("least").alias("of_all")), "component").select("node", "of_all")
    named = distinct.select("key", "node", "copies", "least").join(counted, "node", "left").join(linked, "node", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("of_all", "least").alias("component_id"))
    return keyed.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.93 or more: ``vec_id, n_links, component_id, kept``."""
    found = near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
