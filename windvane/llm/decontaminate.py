"""Benchmark passages in documents, found by winnowed fingerprints.

A window is 13 consecutive words of a benchmark item, or the whole of a
shorter item. Its fingerprint is the smallest hash among its runs of five
words, which depends on the window alone: every document that shares the
window shares its fingerprint, wherever it stands. Documents are fingerprinted
window by window, windows whose fingerprint no benchmark window has are left
out at once, and the others are extended to all their words and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.words import ALPHANUMERIC_LOWER, Words, lists, slices, split_words
from windvane.session import bounded_broadcast
from windvane.sources.tables import read_table

WINDOW, RUN = 13, 5
#: Slots of the fingerprint filter. Its size is fixed; with more fingerprints it only lets more windows through.
SLOTS = 1 << 20


def fingerprints(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, fingerprint and hash of every window of n words."""
    at, hashes = words.windows(n)
    run = min(n, RUN)
    runs = np.zeros(len(words.hashes), dtype=np.uint64)
    starts, values = words.windows(run)
    runs[starts] = values
    least = runs[at]
    for k in range(1, n - run + 1):
        np.minimum(least, runs[at + k], out=least)
    return at, least, hashes


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of benchmark items: n, fingerprint slot and window hash."""
    for batch in batches:
        for texts in slices(batch["text"]):
            words = split_words(texts, ALPHANUMERIC_LOWER)
            counts, row = words.counts(), words.row_of()
            for n in np.unique(np.minimum(counts[counts > 0], WINDOW)):
                at, least, hashes = fingerprints(words, int(n))
                fits = np.ones(len(at), bool) if n == WINDOW else counts[row[at]] == n
                at, least, hashes = at[fits], least[fits], hashes[fits]
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].take(pa.array(texts.first + row[at])), pa.array(np.full(len(at), n, np.int32)),
                     pa.array((least % SLOTS).astype(np.int32)), pa.array(hashes.view(np.int64))],
                    ["item_id", "n", "slot", "hash"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, n, slot, hash`` of every distinct window of the benchmark items."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return (benchmark.select("item_id", "text")
            .mapInArrow(_item_windows, f"item_id {kind}, n int, slot int, hash bigint").distinct())


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists the ids of the items those windows belong to, in order of
    their text. Null and empty texts have no words, null and empty items no
    windows; a repeated item counts under each of its ids. Rows without an id
    and rows that share one are documents of their own.
    """
    known = bounded_broadcast(benchmark_windows(benchmark))
    # At most one row for each slot and window length, however large the benchmark is.
    slots: dict[int, np.ndarray] = {}
    for n, slot in known.select("n", "slot").distinct().toPandas().itertuples(index=False):
        slots.setdefault(int(n), np.zeros(SLOTS, dtype=bool))[slot] = True
    shared = documents.sparkSession.sparkContext.broadcast({n: np.packbits(s) for n, s in slots.items()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {n: np.unpackbits(s).astype(bool) for n, s in shared.value.items()}
        for batch in batches:
            for texts in slices(batch["text"]):
                words = split_words(texts, ALPHANUMERIC_LOWER)
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64))]
                for n, passes in filters.items():
                    at, least, hashes = fingerprints(words, n)
                    hit = passes[(least % SLOTS).astype(np.int64)]
                    found.append((at[hit], np.full(hit.sum(), n, np.int32), hashes[hit]))
                at, n, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(at, kind="stable")
                at, n, hashes = at[order], n[order], hashes[order]
                rows = np.searchsorted(at, words.rows)
                start = at - np.repeat(words.rows[:-1], np.diff(rows))
                windows = pa.StructArray.from_arrays(
                    [pa.array(start.astype(np.int32)), pa.array(n), pa.array(hashes.view(np.int64))],
                    ["start", "n", "hash"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][texts.first:texts.last], pa.array(words.counts().astype(np.int64)),
                     lists(windows, np.diff(rows))], ["doc_id", "n_words", "windows"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, windows array<struct<start:int,n:int,hash:bigint>>")
    windows = scanned.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "n_words", F.explode_outer("windows").alias("w")).select("row", "doc_id", "n_words", "w.start", "w.n", "w.hash")
    hits = (windows.join(known.select("n", "hash", "item_id"), ["n", "hash"], "left")
            .groupBy("row", "doc_id", "n_words").agg(
                F.sort_array(F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("start", "n")))).alias("spans"),
                F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    # Spans come in order of their start, so each adds what reaches beyond the words counted so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["start"] + span["n"] - F.greatest(done["end"], span["start"])))
            .alias("words"), F.greatest(done["end"], span["start"] + span["n"]).alias("end")))
    return hits.select("doc_id", "n_words", covered["words"].cast("long").alias("n_hit"), "items")


def is_contaminated() -> Column:
    """At least a twentieth of the words, and one word, belong to benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
