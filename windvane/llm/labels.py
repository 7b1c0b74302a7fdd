"""What rows of documents are known by, labelled documents to learn from, and the held-out rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def row_key() -> Column:
    """What a row of documents is known by: its id and a hash of its text.

    Rows without an id, and rows that share one, are thus told apart. Rows
    equal in both are the same document repeated, and fare alike.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training: Column, most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents for which ``training`` holds.

    Which ones is decided by a hash of the id, so reruns agree. Labels that
    are null are left out; a document labelled more than once takes the mean
    label, rounded. Only the chosen ids, ``most`` rows, are broadcast to meet
    the texts.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & training)
              .groupBy("doc_id").agg(F.round(F.avg(label)).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
