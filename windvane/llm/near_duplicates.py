"""Near-duplicate documents by sketches of their word shingles, confirmed on the full sets.

Every document's set of shingles is summed up by a fast similarity sketch: in
each round every shingle falls into one bin with a random value, and a bin
keeps the smallest value of the first round that reached it. Rounds go on
until every bin is filled, so short texts get whole sketches too, and two sets
agree in a bin with a chance equal to their similarity. Bins are hashed in
bands; documents that share a band are candidates.

Documents with equal sets are one from the start. The members of a band are
not paired with each other but with one of them, in two rounds. What is still
apart then is compared by how it differs from the band's first document: two
sets that are not both linked to it can only be alike where they lack or add
the same shingles. So a group of thousands of near copies costs a few
comparisons each, and its outliers meet only documents changed in like ways.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.labels import row_key
from windvane.llm.words import SPACED_LOWER, lists, mix, shingle_sets, slices, split_words
from windvane.operators.graph import connected_components
from windvane.session import bounded_broadcast, in_few_parts, materialize
from windvane.sources.tables import read_table

#: At a similarity of 0.8, one pair in 100,000 shares no band.
BANDS, BAND_BINS = 30, 5
BIT_WORDS = -(-BANDS * BAND_BINS // 64)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(shingles: np.ndarray, counts: np.ndarray, bins: int = BANDS * BAND_BINS) -> np.ndarray:
    """One sketch per set: rows x bins. The bins of an empty set stay empty."""
    filled = np.full(len(counts) * bins, _EMPTY)
    row = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    for i in range(2 * bins):
        if not len(row):
            break
        hashed = mix(shingles + np.uint64((i + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        # After as many rounds as there are bins, every shingle falls into the same bin, one after the other.
        bin_ = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if i < bins else i - bins
        at = row * bins + bin_
        free = filled[at] == _EMPTY
        np.minimum.at(filled, at[free], (hashed[free] << np.uint64(32)) | (hashed[free] >> np.uint64(32)))
        unfinished = (filled.reshape(-1, bins) == _EMPTY).any(axis=1)[row]
        shingles, row = shingles[unfinished], row[unfinished]
    return filled.reshape(-1, bins)


def band_hashes(sketch: np.ndarray) -> np.ndarray:
    """Rows x bands: one hash for each band of a sketch, different between bands."""
    parts = sketch.reshape(len(sketch), BANDS, BAND_BINS)
    hashed = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sketch), axis=0)
    for k in range(BAND_BINS):
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return hashed


def sketch_bits(sketch: np.ndarray) -> np.ndarray:
    """Rows x words of 64 bits: one bit of every bin. Sets of similarity s differ in (1 - s) / 2 of the bits."""
    bits = np.packbits((mix(sketch) & np.uint64(1)).astype(np.uint8), axis=1)
    padded = np.zeros((len(sketch), 8 * BIT_WORDS), dtype=np.uint8)
    padded[:, :bits.shape[1]] = bits
    return padded.view(np.int64)


def _sketched(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                shingles, counts = shingle_sets(split_words(texts, SPACED_LOWER), size)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
                ends = np.cumsum(counts)
                sketch = sketches(shingles, counts)
                bands = band_hashes(sketch)[counts > 0]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"][texts.first:texts.last], pa.array(counts.astype(np.int64)),
                     pa.array((sums[ends] - sums[ends - counts]).view(np.int64)),
                     lists(bands.ravel().view(np.int64), np.where(counts > 0, BANDS, 0)),
                     lists(sketch_bits(sketch).ravel(), np.full(len(counts), BIT_WORDS))],
                    ["key", "n_shingles", "set_hash", "bands", "bits"])
    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                shingles, counts = shingle_sets(split_words(texts, SPACED_LOWER), size)
                yield pa.RecordBatch.from_arrays([batch["node"][texts.first:texts.last],
                                                  lists(shingles.view(np.int64), counts)], ["node", "shingles"])
    return run


def changed_alike(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of nodes that may be linked, judged by their differences from a common third set.

    ``members`` holds (first, node, component); all nodes of a ``first`` have
    been compared with it, so linked ones are in its component. With ``d`` the
    number of shingles by which a node differs from ``first``, and ``c`` those
    differences that two nodes share, the two sets differ in dx + dy - 2c
    shingles. Linked nodes of different components therefore share
    differences, and the first shared one, in an order common to all nodes of
    a ``first``, stands early in both lists and has enough others behind it.
    The rarest differences come first in that order, those that no other
    component has before all, so few nodes meet at each of the early ones.
    """
    groups = members.groupBy("first").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    changes = F.concat(F.array_except("shingles", "of_first"), F.array_except("of_first", "shingles"))
    changed = materialize(
        members.join(groups.select("first"), "first").join(sets.toDF("first", "of_first"), "first")
        .join(sets.toDF("node", "shingles"), "node")
        .select("first", "node", "component", F.size("shingles").alias("n"), changes.alias("changes")))
    each = changed.select("first", "node", "component", "n", F.size("changes").alias("d"), F.explode("changes").alias("change"))
    shared = in_few_parts(materialize(
        each.groupBy("first", "change").agg(F.count("*").alias("often"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high").select("first", "change", "often")))
    ordered = each.join(shared, ["first", "change"]).groupBy("first", "node", "component", "n", "d").agg(
        F.array_sort(F.collect_list(F.struct("often", "change"))).alias("shared"))
    # Of a linked node's differences, at most this many are not shared; the list's own start counts those of no other component.
    unshared = F.floor(F.col("n") * (100 - percent) / percent).cast("int")
    some = in_few_parts(materialize(
        ordered.select("first", "node", "component", "n", "d", unshared.alias("most"), F.posexplode("shared").alias("at", "change"),
                       F.size("shared").alias("size"))
        .filter("d - size + at <= most")
        .select("first", "change.change", F.struct("node", "component", "n", "d", (F.col("size") - F.col("at")).alias("left")).alias("x"))))
    return some.join(some.withColumnRenamed("x", "y"), ["first", "change"]).filter(
        "x.node < y.node and x.component <> y.component and "
        f"{100 + percent} * (x.d + y.d - 2 * least(x.left, y.left)) <= {100 - percent} * (x.n + y.n)").select("x", "y")


def labels_after(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, component`` of all nodes, named by the smallest node two steps of smallest neighbours away.

    Nodes of one name are connected; connected nodes may still differ in
    name, which costs comparisons later, but no link.
    """
    both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")).toDF("node", "to")
    least = in_few_parts(materialize(both.groupBy("node").agg(F.min("to").alias("to"))))
    further = least.select(F.col("node").alias("to"), F.col("to").alias("component"))
    return in_few_parts(materialize(
        nodes.join(least.join(further, "to"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))))


def named_by(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` with each component renamed to the one that ``found`` (node, component) puts it in."""
    further = found.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return in_few_parts(materialize(
        labels.join(further, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id``.

    Two documents are linked where the intersection of their sets of
    ``size``-word shingles (white-space words, A-Z in lower case) is at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest
    id reachable over links. Null and empty texts have no shingles and are
    linked with nothing. Rows without an id, and rows that share one, are
    documents of their own; a group without any id has none either.
    """
    texts = documents.select("doc_id", "text").withColumn("key", row_key())
    kind = texts.schema["key"].dataType.simpleString()
    sketched = materialize(texts.select("key", "text").mapInArrow(
        _sketched(size), f"key {kind}, n_shingles bigint, set_hash bigint, bands array<bigint>, bits array<bigint>"))
    # A node is a distinct set. Written with the sets, its number stays the same for every later step.
    groups = materialize(sketched.filter("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(
        F.min("key").alias("first"), F.min("key.doc_id").alias("least"), F.any_value("bands").alias("bands"),
        F.any_value("bits").alias("bits")).withColumn("node", F.monotonically_increasing_id()))
    one = F.struct("node", "n_shingles", *[F.col("bits")[k].alias(f"bits{k}") for k in range(BIT_WORDS)])
    banded = groups.select(F.explode("bands").alias("band"), one.alias("x"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = in_few_parts(materialize(banded.join(shared, "band")))

    nodes = in_few_parts(materialize(members.select("x.node").distinct()))
    involved = bounded_broadcast(groups.join(nodes, "node").select(F.col("first").alias("key"), "node"))
    sets = materialize(texts.join(involved, "key").select("node", "text").mapInArrow(
        _sets(size), "node bigint, shingles array<bigint>").dropDuplicates(["node"]))

    # Sizes and sketches rule out most pairs that share a band by chance: of the linked ones, three in a million.
    share, bins = (1 - percent / 100) / 2, BANDS * BAND_BINS
    most = int(bins * share + 4.5 * (bins * share * (1 - share)) ** 0.5)
    likely = (f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles) and "
              + " + ".join(f"bit_count(x.bits{k} ^ y.bits{k})" for k in range(BIT_WORDS)) + f" <= {most}")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (x, y) that are linked by their full sets, as (a, b)."""
        ids = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        common = F.size(F.array_intersect("of_a", "of_b"))
        return (ids.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
                .filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))

    def meeting(labels: DataFrame, order: Column) -> tuple[DataFrame, DataFrame]:
        """Members of all bands with their components, and one member, the first by ``order``, of each band that has several."""
        apart = members.join(labels, F.col("x.node") == F.col("node")).select("band", "x", "component")
        return apart, in_few_parts(materialize(
            apart.groupBy("band").agg(F.min_by(F.struct("x", "component"), order).alias("one"),
                                      F.min("component").alias("low"), F.max("component").alias("high"))
            .filter("low < high").select("band", F.col("one.x").alias("y"), F.col("one.component").alias("other"))))

    # A band's members meet its first document, then one that differs from band to band.
    links, labels = None, nodes.withColumn("component", F.col("node"))
    first, other = F.col("x.node"), F.xxhash64("x.node", "band")
    for order in (first, other):
        apart, mixed = meeting(labels, order)
        if mixed.isEmpty():
            break
        found = in_few_parts(materialize(confirmed(apart.join(mixed, "band").filter(f"component <> other and {likely}"))))
        links = found if links is None else links.union(found)
        labels = labels_after(links, nodes)
    if links is not None:
        labels = named_by(nodes.withColumn("component", F.col("node")), connected_components(links))
        # What is apart even so meets those changed alike; their links join whole components.
        apart, mixed = meeting(labels, first)
        met = apart.join(mixed, "band").select(F.col("y.node").alias("first"), "x.node", "component")
        if not mixed.isEmpty():
            found = confirmed(changed_alike(in_few_parts(materialize(met.filter("node <> first").distinct())), sets, percent))
            of = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
            joined = in_few_parts(materialize(
                found.join(of("a"), "a").join(of("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct()))
            if not joined.isEmpty():
                labels = named_by(labels, connected_components(joined))

    named = groups.select("n_shingles", "set_hash", "node", "least")
    if links is not None:
        linked = in_few_parts(materialize(named.select("node", "least").join(labels, "node")))
        least = linked.groupBy("component").agg(F.min("least").alias("of_all"))
        named = named.join(linked.join(least, "component").select("node", "of_all"), "node", "left").withColumn(
            "least", F.coalesce("of_all", "least"))
    return sketched.join(named.select("n_shingles", "set_hash", "least"), ["n_shingles", "set_hash"], "left").select(
        "key.doc_id", "n_shingles", F.coalesce("least", "key.doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents alike in 85% of their three-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    found = near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
