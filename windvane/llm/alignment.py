"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut the same bytes. Tokens that overlap belong together, and
the groups end where both tokenizers end a token. They are found for many
texts at once by pointer jumping: every token points to the token that
overlaps it and reaches farthest to the right, and following the pointer of
the pointer doubles the distance each time, until every token points to the
last one of its group.

All pairs of tokens in a group are linked. How many documents link a pair of
ids is counted over the corpus: each task adds up its own texts first. The
most frequent pairs, a bounded number, are then looked up where the texts are;
only links between rarer ones are joined to their counts.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.words import lists, slices
from windvane.session import bounded_broadcast, job_folder, materialize
from windvane.sources.tables import read_table

#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pairs of ids whose counts every task holds; links spelled out at once; pairs that a task adds up before it hands them on.
FREQUENT, LINKS_AT_ONCE, PAIRS_AT_ONCE = 1 << 20, 1 << 21, 1 << 21
#: Links of a group from which on equal tokens of it are put together first.
LARGE_GROUP = 4096

Batches = Iterator[pa.RecordBatch]


@dataclass
class Vocabulary:
    """The bytes of each id."""

    tokens: list[bytes]

    def __len__(self) -> int:
        return len(self.tokens)

    @functools.cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens], dtype=np.int64)

    @property
    def stored(self) -> np.dtype:
        """What an id is stored as."""
        return np.min_scalar_type(len(self) - 1)


@functools.cache
def byte_level(path: str):
    """Encoder and vocabulary of a byte-level tokenizer stored as JSON; special tokens are plain text to it."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Bytes that don't print are written as the characters from 256 on, in order.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in stored["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (1 + max(special | set(ranks.values())))
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding(posixpath.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary, Vocabulary(tokens)


@functools.cache
def pieces(path: str):
    """Encoder and vocabulary of a sentence-piece model; it puts a space before each text by itself."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = model.id_to_piece(list(range(model.get_piece_size())))
    tokens = [bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return functools.partial(model.encode, num_threads=1), Vocabulary(tokens)


def _tokenized(first: str, second: str):
    def run(batches: Batches) -> Batches:
        (encode_a, a), (encode_b, b) = byte_level(first), pieces(second)
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.slice(part.first, part.last - part.first)
                found = []
                texts = [t or "" for t in rows["text"].to_pylist()]
                for text, ids in zip(texts, encode_b(texts), strict=True):
                    spaced = " " + text
                    # The byte-level tokenizer loses nothing; the other one may normalize.
                    same = text and b"".join(map(b.tokens.__getitem__, ids)) == spaced.encode()
                    found.append((encode_a(spaced), ids) if same else ((), ()))
                columns = [pa.array([np.array(f[k], dtype=side.stored).tobytes() for f in found], pa.binary())
                           for k, side in enumerate((a, b))]
                yield pa.RecordBatch.from_arrays([rows["row"], rows["doc_id"], *columns], ["row", "doc_id", "a", "b"])
    return run


@dataclass
class Aligned:
    """Tokens of some documents: ids, how many each document has, and the group of each token, numbered through."""

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    group_doc: np.ndarray


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For the tokens of both sides that end at these bytes of the same text: the last token of each one's group.

    Tokens are numbered through, those of the first side first.
    """
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)
    # Where both sides end a token, the first side's one is the last of its group.
    to = np.concatenate([np.where(b_ends[over_a] > a_ends, n + over_a, np.arange(n)), np.searchsorted(a_ends, b_ends)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


def align(batch: pa.RecordBatch, vocabularies: tuple[Vocabulary, Vocabulary]) -> Aligned:
    """Groups of the stored tokens of a batch."""
    ids, counts = [], []
    for side, vocabulary in zip(("a", "b"), vocabularies, strict=True):
        stored = batch[side].to_pylist()
        ids.append(np.frombuffer(b"".join(stored), dtype=vocabulary.stored).astype(np.int64))
        counts.append(np.array([len(s) // vocabulary.stored.itemsize for s in stored], dtype=np.int64))
    (a, b), n = ids, len(ids[0])
    a_ends, b_ends = (np.cumsum(v.lengths[i]) for v, i in zip(vocabularies, ids, strict=True))
    last = group_ends(a_ends, b_ends) if n else np.zeros(0, dtype=np.int64)
    ends = last[:n] == np.arange(n)
    number = np.cumsum(ends) - 1
    doc = np.repeat(np.arange(len(batch)), counts[0])
    return Aligned(a, b, *counts, number[last[:n]], number[last[n:]], doc[ends])


def _put_together(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group and how often each stands there."""
    keys, times = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, times


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def linked_pairs(found: Aligned, a_size: int, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id pair (first id times ``b_size`` plus second id) and number of links, for each pair linked in a document."""
    groups = len(found.group_doc)
    a_group, a, b_group, b = found.a_group, found.a, found.b_group, found.b
    a_times = b_times = None
    if (np.bincount(a_group, minlength=groups) * np.bincount(b_group, minlength=groups)).max(initial=0) > LARGE_GROUP:
        a_group, a, a_times = _put_together(a_group, a, a_size)
        b_group, b, b_times = _put_together(b_group, b, b_size)
    b_counts = np.bincount(b_group, minlength=groups)
    b_first = np.cumsum(b_counts) - b_counts
    each = b_counts[a_group]
    before = np.concatenate([[0], np.cumsum(each)])
    keys, times, at = [], [], 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(before, before[at] + LINKS_AT_ONCE, side="right")) - 1)
        one = np.repeat(np.arange(at, to), each[at:to])
        other = b_first[a_group[one]] + np.arange(before[at], before[to]) - before[one]
        key = (found.group_doc[a_group[one]] * a_size + a[one]) * b_size + b[other]
        if a_times is None:
            key, count = np.unique(key, return_counts=True)
        else:
            key, count = _sums(key, a_times[one] * b_times[other])
        keys.append(key)
        times.append(count)
        at = to
    if not keys:
        return (np.zeros(0, dtype=np.int64),) * 3
    key, count = (keys[0], times[0]) if len(keys) == 1 else _sums(np.concatenate(keys), np.concatenate(times))
    doc, pair = np.divmod(key, a_size * b_size)
    return doc, pair, count


@functools.cache
def _written(size: int) -> list[str]:
    """Each id with what may follow it: another token of its side, the other side, or the next group."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def spelled(found: Aligned, size: int) -> list[str]:
    """Digest of each document's groups, written as ``1,2|3;4|5,6``: ids of the first side, then of the second. '' without tokens."""
    groups = len(found.group_doc)
    a_last = np.append(found.a_group[1:] != found.a_group[:-1], True)[:len(found.a)]
    b_last = np.append(found.b_group[1:] != found.b_group[:-1], True)[:len(found.b)]
    # A token stands behind those of its own side before it and those that the other side has up to there.
    a_until = np.cumsum(np.bincount(found.a_group, minlength=groups))
    b_until = np.concatenate([[0], np.cumsum(np.bincount(found.b_group, minlength=groups))])
    order = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    order[np.arange(len(found.a)) + b_until[found.a_group]] = found.a * 3 + a_last
    order[np.arange(len(found.b)) + a_until[found.b_group]] = found.b * 3 + b_last * 2
    borders = np.concatenate([[0], np.cumsum(found.a_counts + found.b_counts)]).tolist()
    order, names = order.tolist(), _written(size)
    return [hashlib.sha256("".join(map(names.__getitem__, order[i:j]))[:-1].encode()).hexdigest() if j > i else ""
            for i, j in zip(borders[:-1], borders[1:], strict=True)]


def _in_parts(batch: pa.RecordBatch, tokens: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Rows of a batch of stored tokens, about so many tokens at once."""
    before = np.concatenate([[0], np.cumsum([len(s) // 2 for s in batch["a"].to_pylist()])])
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(before, before[at] + tokens, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _pair_counts(first: str, second: str):
    """Stored tokens to ``pair, n``: documents of the task that link a pair."""
    def run(batches: Batches) -> Batches:
        vocabularies = byte_level(first)[1], pieces(second)[1]
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        waiting, held = [], 0
        for batch in batches:
            for part in _in_parts(batch):
                _, found, _ = linked_pairs(align(part, vocabularies), *map(len, vocabularies))
                waiting.append(np.unique(found, return_counts=True))
                held += len(waiting[-1][0])
                if held > PAIRS_AT_ONCE:
                    pairs, counts = _sums(*map(np.concatenate, zip((pairs, counts), *waiting, strict=True)))
                    waiting, held = [], 0
                    if len(pairs) > PAIRS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                        pairs, counts = pairs[:0], counts[:0]
        pairs, counts = _sums(*map(np.concatenate, zip((pairs, counts), *waiting, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
    return run


def _looked_up(first: str, second: str, known: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Stored tokens to the figures of each document, with the links whose pairs are not ``known`` left as a list."""
    def run(batches: Batches) -> Batches:
        vocabularies = byte_level(first)[1], pieces(second)[1]
        for batch in batches:
            for part in _in_parts(batch):
                found = align(part, vocabularies)
                doc, pair, links = linked_pairs(found, *map(len, vocabularies))
                at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                hit = known[at] == pair
                borders = np.searchsorted(doc, np.arange(len(part) + 1))
                total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[borders])
                rest = total(~hit)
                columns = [part["row"], part["doc_id"], found.a_counts, found.b_counts,
                           np.bincount(found.group_doc, minlength=len(part)), total(links),
                           total(links * hit * best[at]), total(links * hit * counts[at]),
                           spelled(found, max(map(len, vocabularies))), lists(pair[~hit], rest), lists(links[~hit], rest)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                                 ["row", "doc_id", *FIGURES, "groups_sha256", "pairs", "links"])
    return run


#: Figures of a document: tokens of both sides, groups, links, links that no other of their first id beats, and the sum of their counts.
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def pair_table(tokens: DataFrame, first: str, second: str) -> DataFrame:
    """``pair, n, best``: the documents that link each pair of ids, and whether no pair with the same first id has more."""
    size = len(pieces(second)[1])
    counts = materialize(tokens.select("a", "b").mapInArrow(_pair_counts(first, second), "pair bigint, n bigint")
                         .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("id", F.expr(f"pair div {size}")))
    most = bounded_broadcast(counts.groupBy("id").agg(F.max("n").alias("most")))
    return materialize(counts.join(most, "id").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def most_frequent(table: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs from some power of two of documents on, at most ``most`` of them, in order after a first one that is none."""
    levels = table.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count("*").alias("pairs")).collect()
    taken, digits = 0, 64
    for level in sorted(levels, reverse=True):
        taken += level["pairs"]
        if taken > most:
            break
        digits = level["digits"]
    found = table.filter(F.length(F.bin("n")) >= digits).toPandas().sort_values("pair")
    return tuple(np.append(np.array([none], dtype=kind), found[column].to_numpy(dtype=kind))
                 for column, none, kind in (("pair", -1, np.int64), ("n", 0, np.int64), ("best", False, bool)))


def align_tokens(documents: DataFrame, first: str, second: str, out: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, the ``FIGURES`` and ``groups_sha256`` of every document.

    ``first`` is the file of a byte-level tokenizer, ``second`` that of a
    sentence-piece model; every executor must see both. The tokens are
    written once below ``out``. Texts are encoded with a space before them
    and special tokens as plain text. A text that is null or empty, or that
    the second tokenizer changes, has no tokens: zeros and ''. Rows without
    an id and rows that share one are documents of their own.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    path = posixpath.join(out, "tokens")
    rows.mapInArrow(_tokenized(first, second), f"row bigint, doc_id {kind}, a binary, b binary").write.option(
        "compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    table = pair_table(tokens, first, second)
    figures = ", ".join(f"{f} bigint" for f in FIGURES)
    found = materialize(tokens.mapInArrow(
        _looked_up(first, second, *most_frequent(table, frequent)),
        f"row bigint, doc_id {kind}, {figures}, groups_sha256 string, pairs array<bigint>, links array<bigint>"))
    rare = (found.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.links")
            .join(table, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("best"),
                                                    F.sum(F.col("n") * F.col("links")).alias("sum")))
    more = lambda figure, rest: (F.col(figure) + F.coalesce(rest, F.lit(0))).alias(figure)
    return found.join(rare, "row", "left").select("doc_id", *FIGURES[:4], more("n_best", "best"), more("count_sum", "sum"), "groups_sha256")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut every document, from files in ``tokenizers`` (default: TOKENIZER_DIR)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, folder, "documents"), posixpath.join(tokenizers, "byte_bpe_50k.json"),
                        posixpath.join(tokenizers, "piece_bpe_32k.model"), job_folder(spark, "alignment"))
