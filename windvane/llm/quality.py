"""Document quality from a small convolutional network over UTF-8 bytes.

A document is cut into overlapping chunks that cover all of it. Learned
filters slide over the byte embeddings of a chunk and over one more input,
the share of byte sequences that repeat what stood a few bytes before (text
stuck in a loop). Each filter keeps its strongest answer per chunk; the
answers are weighed into one logit per chunk, and the mean over the chunks
gives the probability. The network is NumPy throughout: it is fitted on a
bounded sample of labelled documents and then applied in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.labels import fold, labelled_sample
from windvane.llm.words import Texts, slices
from windvane.sources.tables import read_table

CHUNK, OVERLAP = 256, 32
WIDTH, STRIDE = 8, 4
WINDOWS = (CHUNK - WIDTH) // STRIDE + 1
EMBEDDING, FILTERS = 4, 16
#: Distances, in bytes, at which a repeated sequence is looked for, and windows over which the share is taken.
LOOKBACK, SMOOTH = range(3, 25), 8
#: Labelled documents that the network is fitted on, and chunks that each training step draws from one of them.
TRAINING_DOCUMENTS, DRAWN_CHUNKS = 4000, 6


def cut(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of a slice of texts, zero-padded, and the number of chunks of each row (one at least)."""
    sizes = np.diff(texts.borders)
    step = CHUNK - OVERLAP
    counts = np.maximum(1, -(-(sizes - OVERLAP) // step))
    first = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    starts = np.repeat(texts.borders[:-1], counts) + within * step
    left = np.repeat(texts.borders[1:], counts) - starts
    data = np.concatenate([texts.data, np.zeros(CHUNK, dtype=np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[np.minimum(starts, len(texts.data))]
    return np.where(np.arange(CHUNK) < left[:, None], chunks, 0).astype(np.uint8), counts


def repeated_share(chunks: np.ndarray) -> np.ndarray:
    """Per window, the share of recent four-byte sequences that also stand a few bytes earlier."""
    wide = chunks.astype(np.uint32)
    grams = wide[:, :-3] | wide[:, 1:-2] << 8 | wide[:, 2:-1] << 16 | wide[:, 3:] << 24
    at = np.arange(WINDOWS) * STRIDE
    hit = np.zeros((len(chunks), WINDOWS), dtype=bool)
    for d in LOOKBACK:
        seen = at >= d
        hit[:, seen] |= grams[:, at[seen]] == grams[:, at[seen] - d]
    hit &= grams[:, at] != 0
    sums = np.zeros((len(chunks), WINDOWS + SMOOTH), dtype=np.float32)
    np.cumsum(hit, axis=1, out=sums[:, SMOOTH:])
    return (sums[:, SMOOTH:] - sums[:, :-SMOOTH]) / SMOOTH


@dataclass
class ByteNetwork:
    """Byte embeddings, filters over windows of bytes, and weights of the pooled filters."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 11) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        return cls(normal(256, EMBEDDING, scale=0.5), normal(WIDTH * EMBEDDING + 1, FILTERS, scale=0.25),
                   np.zeros(FILTERS, np.float32), normal(FILTERS, scale=0.25), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.offsets, self.weights, self.bias]

    def windows(self, chunks: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Inputs of the filters: chunk x window x (embedded bytes, repeated share)."""
        embedded = self.embedding[chunks].reshape(len(chunks), CHUNK * EMBEDDING)
        spans = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING]
        return np.concatenate([spans, repeats[:, :, None]], axis=2)

    def pooled(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer per chunk, and the window that gave it."""
        answers = inputs @ self.filters
        best = answers.argmax(axis=1)
        return np.take_along_axis(answers, best[:, None], axis=1)[:, 0] + self.offsets, best

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        strongest = (self.windows(chunks, repeated_share(chunks)) @ self.filters).max(axis=1) + self.offsets
        return np.maximum(strongest, 0) @ self.weights + self.bias[0]

    def gradients(self, chunks: np.ndarray, repeats: np.ndarray, row: np.ndarray, counts: np.ndarray,
                  labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over documents; chunk i belongs to document row[i]."""
        inputs = self.windows(chunks, repeats)
        pooled, best = self.pooled(inputs)
        active = np.maximum(pooled, 0)
        logit = np.bincount(row, active @ self.weights, len(labels)) / counts + self.bias[0]
        error = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
        per_chunk = (error / counts)[row].astype(np.float32)
        to_filters = per_chunk[:, None] * self.weights * (pooled > 0)
        chosen = np.take_along_axis(inputs, best[:, :, None], axis=1)
        filters = np.einsum("nfi,nf->if", chosen, to_filters)
        to_bytes = (to_filters[:, :, None] * self.filters.T[None, :, :-1]).reshape(-1, EMBEDDING)
        at = best[:, :, None] * STRIDE + np.arange(WIDTH)
        used = np.take_along_axis(chunks[:, None, :], at, axis=2).ravel()
        embedding = np.stack([np.bincount(used, to_bytes[:, k], 256) for k in range(EMBEDDING)], axis=1)
        return [embedding, filters, to_filters.sum(0), active.T @ per_chunk, np.array([error.sum()])]


def train(documents: list[np.ndarray], labels: np.ndarray, steps: int = 1000, batch: int = 48,
          rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the network to documents given as arrays of chunks, with Adam; the same input gives the same network.

    Each step draws some documents, and of each a few of all its chunks.
    """
    network, rng = ByteNetwork.fresh(), np.random.default_rng(seed)
    repeats = [repeated_share(d) for d in documents]
    first = [np.zeros_like(p) for p in network.parameters()]
    second = [np.zeros_like(p) for p in network.parameters()]
    for step in range(1, steps + 1):
        picked = rng.choice(len(documents), min(batch, len(documents)), replace=False)
        drawn = [rng.permutation(len(documents[i]))[:DRAWN_CHUNKS] for i in picked]
        counts = np.array([len(chunks) for chunks in drawn])
        gradients = network.gradients(np.concatenate([documents[i][chunks] for i, chunks in zip(picked, drawn, strict=True)]),
                                      np.concatenate([repeats[i][chunks] for i, chunks in zip(picked, drawn, strict=True)]),
                                      np.repeat(np.arange(len(picked)), counts), counts, labels[picked])
        for p, g, m, v in zip(network.parameters(), gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            scale = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            p -= (scale * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return network


def _training_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            chunks, counts = cut(texts)
            kept = [part.tobytes() for part in np.split(chunks, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch["label"][texts.first:texts.last], pa.array(kept, pa.binary())],
                                             ["label", "chunks"])


def fit_quality(documents: DataFrame, labels: DataFrame, training, label: str = "quality",
                most: int = TRAINING_DOCUMENTS) -> ByteNetwork | None:
    """The network fitted to at most ``most`` labelled documents for which ``training`` holds.

    Their whole texts reach the driver, some 15 megabytes at 3,500 bytes a
    text, however large the corpus is. None if there is nothing to learn from.
    """
    sample = labelled_sample(documents, labels, label, training, most)
    rows = sample.select("label", "text").mapInArrow(_training_chunks, "label int, chunks binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["label", "chunks"])  # rows arrive in any order
    found = [np.frombuffer(c, dtype=np.uint8).reshape(-1, CHUNK) for c in rows["chunks"]]
    return train(found, rows["label"].to_numpy(dtype=np.float32))


def score_quality(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Every column of ``documents`` with ``score``, the probability of good quality.

    A column of that name is replaced. Null and empty texts are scored as a
    chunk of padding; without a network every score is 0.5.
    """
    kept = documents.drop("score")
    schema = kept.withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            for texts in slices(batch["text"]) if network is not None else ():
                chunks, counts = cut(texts)
                logits = np.concatenate([network.logits(chunks[i:i + 512]) for i in range(0, len(chunks), 512)])
                mean = np.add.reduceat(logits.astype(float), np.cumsum(counts) - counts) / counts
                scores[texts.first:texts.last] = 1 / (1 + np.exp(-mean))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return kept.mapInArrow(run, schema)


#: Documents scored below this are rejected.
GOOD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the ids is held out: their labels are never learned from.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = fit_quality(documents, labels, fold("doc_id", 5) != 0)
    return score_quality(documents.select("doc_id", "text"), network).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
