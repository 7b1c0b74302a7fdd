"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Terms are words and their first four bytes, so inflected forms meet. The
cosine is taken over all terms of a text that any labelled example holds,
with the document frequencies of the whole corpus; terms that are clearly more
frequent in toxic examples weigh more. Every document is compared with every
example: frequent terms as a matrix product, the others over posting lists.
Near neighbours count more in the vote, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.labels import fold, labelled_sample
from windvane.llm.words import ALPHANUMERIC_LOWER, Texts, lists, prefixed_words, slices
from windvane.session import materialize
from windvane.sources.tables import read_table

#: Labelled examples in the index, at most.
EXAMPLES = 20_000
#: How much more frequent a marked term must be in toxic examples, the z-score of the difference, and how much more it weighs.
LIFT, SIGNIFICANCE, MARKED = 3.0, 5.0, 3.0
#: A term is frequent if one in so many examples holds it. Texts compared together.
FREQUENT, TOGETHER = 16, 512
NEIGHBOURS = 15
#: Votes, at the base rate, that every document starts with, and the distance at which a vote counts half.
PRIOR_VOTES, HALF_DISTANCE = 0.5, 0.2
TOXIC = 0.7

Batches = Iterator[pa.RecordBatch]


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every distinct term of a slice of texts."""
    row, terms = prefixed_words(texts, ALPHANUMERIC_LOWER, 4)
    order = np.lexsort((terms, row))
    row, terms = row[order], terms[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return row[at], terms[at], np.diff(np.append(at, len(terms)))


def _term_labels(batches: Batches) -> Batches:
    """Per batch: in how many examples, and how many toxic ones, each term stands. Term 0 counts the examples."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        found = [(np.zeros(len(labels), np.uint64), labels)]
        for texts in slices(batch["text"]):
            row, terms, _ = text_terms(texts)
            found.append((terms, labels[texts.first + row]))
        terms, toxic = (np.concatenate(x) for x in zip(*found, strict=True))
        distinct, at = np.unique(terms, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), pa.array(np.bincount(at)), pa.array(np.bincount(at, toxic).astype(np.int64))],
            ["term", "n", "toxic"])


def toxic_terms(examples: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms that mark toxic examples."""
    counts = examples.select("label", "text").mapInArrow(_term_labels, "term bigint, n bigint, toxic bigint").groupBy(
        "term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    total = materialize(counts)
    examples_n, toxic_n = total.filter("term = 0").agg(F.sum("n"), F.sum("toxic")).first()
    if not toxic_n or toxic_n == examples_n:
        return np.zeros(0, np.uint64)
    clean_n = examples_n - toxic_n
    in_toxic, in_clean = F.col("toxic") / toxic_n, (F.col("n") - F.col("toxic")) / clean_n
    share = F.col("n") / examples_n
    z = (in_toxic - in_clean) / F.sqrt(share * (1 - share) * (1 / toxic_n + 1 / clean_n))
    chosen = (total.filter((F.col("term") != 0) & (F.col("n") < examples_n)).withColumn("z", z)
              .filter((F.col("z") >= SIGNIFICANCE) & (in_toxic >= LIFT * in_clean))
              .select("term").toPandas())
    return np.sort(chosen["term"].to_numpy(dtype=np.int64).view(np.uint64))


def known_terms(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and count of every distinct term that is in the sorted vocabulary."""
    row, found, counts = text_terms(texts)
    number = np.searchsorted(vocabulary, found)
    known = number < len(vocabulary)
    known[known] = vocabulary[number[known]] == found[known]
    return row[known], number[known], counts[known]


def _vectors(batches: Batches) -> Batches:
    """The terms of each labelled example and how often each stands there."""
    for batch in batches:
        for texts in slices(batch["text"]):
            row, terms, counts = text_terms(texts)
            per_row = np.bincount(row, minlength=texts.last - texts.first)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][texts.first:texts.last], batch["label"][texts.first:texts.last],
                 lists(terms.view(np.int64), per_row), lists(counts.astype(np.int32), per_row)], ["doc_id", "label", "terms", "counts"])


def document_frequencies(documents: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and in how many of them each term of the vocabulary stands."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Batches) -> Batches:
        found = np.zeros(len(shared.value) + 1, np.int64)  # the last one counts the documents
        for batch in batches:
            found[-1] += len(batch)
            for texts in slices(batch["text"]):
                found[:-1] += np.bincount(known_terms(texts, shared.value)[1], minlength=len(shared.value))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "n"])

    total = documents.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    found = np.zeros(len(vocabulary) + 1, np.int64)
    found[total["term"]] = total["n"]
    return int(found[-1]), found[:-1]


@dataclass
class ExampleIndex:
    """Unit vectors of labelled examples as posting lists; those of frequent terms become rows of a matrix at the first search."""

    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    base_rate: float
    borders: np.ndarray  # where the postings of each term begin
    example: np.ndarray
    weight: np.ndarray
    column: np.ndarray | None = None  # of each term: its row in the matrix, or -1
    matrix: np.ndarray | None = None

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights * weights).sum())

    @classmethod
    def build(cls, examples: pd.DataFrame, idf: np.ndarray) -> ExampleIndex:
        """``examples`` has ``doc_id, label, terms, counts``; those without terms only count for the base rate."""
        base_rate = float((examples["label"].sum() + 1) / (len(examples) + 20))
        examples = examples[examples["terms"].map(len) > 0].sort_values("doc_id", kind="stable")
        index = cls(idf, examples["doc_id"].to_numpy(), examples["label"].to_numpy(dtype=float), base_rate,
                    np.zeros(len(idf) + 1, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))
        if not len(examples):
            return index
        term = np.concatenate(list(examples["terms"]))
        number = np.repeat(np.arange(len(examples), dtype=np.min_scalar_type(len(examples))), examples["terms"].map(len))
        weight = np.concatenate([index.unit(t, c).astype(np.float32) for t, c in zip(examples["terms"], examples["counts"], strict=True)])
        order = np.argsort(term, kind="stable")
        index.borders[1:] = np.cumsum(np.bincount(term, minlength=len(idf)))
        index.example, index.weight = number[order], weight[order]
        return index

    def spread(self) -> None:
        """Makes the matrix. It is several times the size of the lists, so it is made where it is used, not sent there."""
        frequent = np.flatnonzero(np.diff(self.borders) * FREQUENT > len(self.ids))
        self.column = np.full(len(self.idf), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.example = self.example.astype(np.intp)  # as sums by example need it
        self.matrix = np.zeros((len(frequent), len(self.ids)), np.float32)
        for row, first, last in zip(self.matrix, self.borders[frequent], self.borders[frequent + 1], strict=True):
            row[self.example[first:last]] = self.weight[first:last]

    def nearest_of_each(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, as terms and counts: numbers and cosines of the ``NEIGHBOURS`` nearest examples that share a term."""
        if self.matrix is None:
            self.spread()
        units = [self.unit(terms, counts) if len(terms) else np.zeros(0) for terms, counts in texts]
        queries = np.zeros((len(texts), len(self.matrix)), np.float32)
        for query, (terms, _), unit in zip(queries, texts, units, strict=True):
            dense = self.column[terms] >= 0
            query[self.column[terms[dense]]] = unit[dense]
        for cosines, (terms, _), unit in zip(queries @ self.matrix, texts, units, strict=True):
            rare = self.column[terms] < 0
            terms, unit = terms[rare], unit[rare]
            first, size = self.borders[terms], self.borders[terms + 1] - self.borders[terms]
            at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            cosines = cosines + np.bincount(self.example[at], self.weight[at] * np.repeat(unit, size), minlength=len(cosines))
            least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0.0
            near = np.flatnonzero((cosines >= least) & (cosines > 0))
            near = near[np.lexsort((near, -cosines[near]))[:NEIGHBOURS]]
            yield near, cosines[near]

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``NEIGHBOURS`` nearest examples that share a term, nearest first."""
        return next(self.nearest_of_each([(terms, counts)]))

    def votes(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray]]:
        """For each text the probability of toxicity and the ids of the examples it rests on."""
        for first in range(0, len(texts), TOGETHER):
            for numbers, cosines in self.nearest_of_each(texts[first:first + TOGETHER]):
                votes = HALF_DISTANCE / (HALF_DISTANCE + np.maximum(0, 1 - cosines))
                score = (votes @ self.labels[numbers] + PRIOR_VOTES * self.base_rate) / (votes.sum() + PRIOR_VOTES)
                yield float(score), self.ids[numbers]


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column, label: str = "toxic") -> DataFrame:
    """Per document: ``doc_id, score, evidence``.

    ``score`` is the probability that the text is toxic, ``evidence`` the ids
    of the nearest labelled examples, nearest first. At most ``EXAMPLES``
    labelled documents for which ``training`` holds are learned from. Null and
    empty texts, and others that share no term with an example, get the share
    of toxic examples, and no evidence. Repeated rows come back repeated.
    """
    examples = materialize(labelled_sample(documents, labels, label, training & F.col(label).isin(0, 1), EXAMPLES))
    marked = toxic_terms(examples)
    kind = documents.schema["doc_id"].dataType.simpleString()
    known = examples.dropDuplicates(["doc_id"]).mapInArrow(
        _vectors, f"doc_id {kind}, label int, terms array<bigint>, counts array<int>").toArrow().to_pandas()
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *known["terms"]]).view(np.uint64))
    known["terms"] = [np.searchsorted(vocabulary, t.view(np.uint64)).astype(np.int32) for t in known["terms"]]
    n, found = document_frequencies(documents, vocabulary)
    idf = (1 + np.log((1 + n) / (1 + found))) * np.where(np.isin(vocabulary, marked), MARKED, 1.0)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, ExampleIndex.build(known, idf)))

    def run(batches: Batches) -> Batches:
        vocabulary, index = shared.value
        for batch in batches:
            for texts in slices(batch["text"]):
                row, terms, counts = known_terms(texts, vocabulary)
                borders = np.searchsorted(row, np.arange(texts.last - texts.first + 1))
                votes = list(index.votes([(terms[a:b], counts[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][texts.first:texts.last], pa.array([v[0] for v in votes], pa.float64()),
                     pa.array([v[1].tolist() for v in votes], pa.list_(batch["doc_id"].type))], ["doc_id", "score", "evidence"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, evidence array<{kind}>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, evidence``.

    A third of the ids is held out: their labels are never learned from.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_toxicity(documents, labels, fold("doc_id", 3) != 1).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
