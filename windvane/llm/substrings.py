"""Removal of word passages that stand more than once in a corpus.

A passage counts as repeated from 35 words on. Comparing every window of 35
words would shuffle one row per word. Instead, shorter anchors of 15 words
are hashed only where their position modulo 21 belongs to a difference cover,
five of 21 positions. Any two equal windows, wherever they start, hold an
anchor at the same distance from their starts that is in the cover on both
sides, so documents without a repeated anchor nearby are done. The windows
around repeated anchors are then extended to 35 words and compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.labels import row_key
from windvane.llm.words import SPACED, Texts, Words, lists, slices, split_words
from windvane.session import materialize
from windvane.sources.tables import read_table

WINDOW = 35
#: Every difference modulo PERIOD is one between two members of COVER.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1
RUNS = "array<struct<first:int,last:int>>"

Batches = Iterator[pa.RecordBatch]


def within_rows(words: Words, at: np.ndarray) -> np.ndarray:
    """Positions within the slice as positions within their row."""
    return at - np.repeat(words.rows[:-1], words.counts())[at]


def _numbers(words: Words, at: np.ndarray) -> np.ndarray:
    """Numbers, from 0 in each row, of windows given in order of position."""
    return np.arange(len(at)) - np.searchsorted(at, words.rows[:-1])[words.row_of()[at]]


def _once_per_row(batch: pa.RecordBatch, texts: Texts, row: np.ndarray, numbers: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows hash, key, number, n: each hash once per row, with the number of its first window; n = 2 if there are more."""
    order = np.lexsort((numbers, hashes, row))
    row, numbers, hashes = row[order], numbers[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    again = np.zeros(len(row), dtype=np.int32)
    again[:-1] = new[:-1] & ~new[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[new].view(np.int64)), batch["key"].take(pa.array(texts.first + row[new])),
         pa.array(numbers[new].astype(np.int32)), pa.array(1 + again[new], pa.int32())],
        ["hash", "key", "number", "n"])


def marked(runs: pa.Array, words: Words) -> np.ndarray:
    """True for the numbers, counted from the first word of each row, that lie in the runs of the row."""
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    counts = runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = runs.flatten()
    start = np.repeat(words.rows[:-1], counts)
    np.add.at(change, start + flat.field("first").to_numpy(), 1)
    np.add.at(change, start + flat.field("last").to_numpy() + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _equal_to_marked(words: Words, at: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which windows have the hash of one of the windows of their row whose number is marked."""
    row = words.row_of()[at]
    keys = hashes ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.isin(keys, keys[first[words.rows[row] + _numbers(words, at)]])


def _cover(words: Words) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = words.windows(ANCHOR)
    chosen = np.isin(within_rows(words, at) % PERIOD, COVER)
    return at[chosen], hashes[chosen]


def _anchors(batches: Batches) -> Batches:
    for batch in batches:
        for texts in slices(batch["text"]):
            words = split_words(texts, SPACED)
            at, hashes = _cover(words)
            yield _once_per_row(batch, texts, words.row_of()[at], _numbers(words, at), hashes)


def _extended(batches: Batches) -> Batches:
    """The whole windows around repeated anchors."""
    for batch in batches:
        for texts in slices(batch["text"]):
            words = split_words(texts, SPACED)
            at, hashes = _cover(words)
            repeated = at[_equal_to_marked(words, at, hashes, marked(batch["runs"][texts.first:texts.last], words))]
            near = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(repeated - (PERIOD - 1), 0), 1)
            np.add.at(near, repeated + 1, -1)
            at, hashes = words.windows(WINDOW)
            close = np.cumsum(near)[at] > 0
            yield _once_per_row(batch, texts, words.row_of()[at[close]], _numbers(words, at)[close], hashes[close])


def _runs(batches: Batches) -> Batches:
    """Sorted numbers as runs of consecutive ones."""
    for batch in batches:
        numbers = batch["numbers"]
        counts, flat = numbers.value_lengths().to_numpy(), numbers.flatten().to_numpy()
        row = np.repeat(np.arange(len(counts)), counts)
        new = np.ones(len(flat), dtype=bool)
        new[1:] = (flat[1:] != flat[:-1] + 1) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(flat)) - 1 if len(first) else first
        runs = pa.StructArray.from_arrays([pa.array(flat[first]), pa.array(flat[last])], ["first", "last"])
        yield pa.RecordBatch.from_arrays([batch["key"], lists(runs, np.bincount(row[first], minlength=len(counts)))],
                                         ["key", "runs"])


def _joinable(runs: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The runs, written once, and broadcast if they and their documents are ``most`` at most: some 30 MB."""
    stored = materialize(runs)
    size = stored.agg(F.sum(F.size("runs") + 1)).first()[0] or 0
    return F.broadcast(stored) if size <= most else stored


def _repeated(found: DataFrame) -> DataFrame:
    """``key, runs``: where the hashes that occur more than once stand, as runs of window numbers."""
    kind = found.schema["key"].dataType.simpleString()
    many = found.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1").select("hash")
    # A repeated row lists its numbers more than once.
    return (found.join(many, "hash").groupBy("key").agg(F.sort_array(F.collect_set("number")).alias("numbers"))
            .mapInArrow(_runs, f"key {kind}, runs {RUNS}"))


def _without(schema_names: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in slices(batch["text"]):
                words = split_words(texts, SPACED)
                removed = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                first = marked(batch["runs"][texts.first:texts.last], words)
                if first.any():
                    at, hashes = words.windows(WINDOW)
                    at = at[_equal_to_marked(words, at, hashes, first)]
                    np.add.at(removed, at, 1)
                    np.add.at(removed, at + WINDOW, -1)
                gone = np.cumsum(removed[:-1]) > 0
                kept = _joined(texts, words, ~gone)
                sums = np.concatenate([[0], np.cumsum(gone)])
                rest = [batch[name][texts.first:texts.last] for name in schema_names]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(words.counts().astype(np.int64)), pa.array(np.diff(sums[words.rows])),
                     pa.array(kept, pa.binary()).cast(pa.string())], [*schema_names, "n_words", "n_removed", "kept"])
    return run


def _joined(texts: Texts, words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each row, joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    rows = np.concatenate([[0], np.cumsum(keep)])[words.rows]
    ends_out = np.cumsum(ends - starts + 1)
    source = np.arange(ends_out[-1] if len(ends_out) else 0) + np.repeat(starts - (ends_out - (ends - starts + 1)), ends - starts + 1)
    data = np.append(texts.data, np.uint8(32))[source]
    data[ends_out - 1] = 32  # a space after each word; a row's last one is cut off below
    sizes, text = np.concatenate([[0], ends_out])[rows], data.tobytes()
    return [text[a:max(a, b - 1)] for a, b in zip(sizes[:-1], sizes[1:], strict=True)]


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document with its repeated passages removed: ``doc_id, n_words, n_removed, kept``.

    Every word goes that lies in a window of 35 words which also starts
    anywhere else, in the same document or another; all occurrences are
    judged on the input and removed alike. ``kept`` holds the other words,
    joined by single spaces. Null and empty texts have no words. Rows without
    an id, rows that share one and repeated rows are documents like all
    others.
    """
    texts = documents.select(row_key().alias("key"), "text")
    kind = texts.schema["key"].dataType.simpleString()
    found = f"hash bigint, key {kind}, number int, n int"
    anchors = _joinable(_repeated(texts.mapInArrow(_anchors, found)))
    windows = _joinable(_repeated(texts.join(anchors, "key").mapInArrow(_extended, found)))
    return texts.join(windows, "key", "left").mapInArrow(
        _without(["key"]), f"key {kind}, n_words bigint, n_removed bigint, kept string").select(
            "key.doc_id", "n_words", "n_removed", "kept")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document: ``doc_id, n_words, n_removed, kept_sha256``."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
