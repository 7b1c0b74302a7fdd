"""Removal of repeated lines by overlapping windows of three lines.

Three consecutive lines form a window. Where the same window begins more than
once in the corpus, its first occurrence (smallest document id, then
position) stays and the lines of every later one are removed; overlapping
windows merge into one removed stretch. A single common line in otherwise
different surroundings stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.labels import row_key
from windvane.session import checkpoint_root
from windvane.sources.tables import read_table

WINDOW = 3


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``key, covered``: for each document with later occurrences, the numbers of its lines to remove, from 0.

    Each window is a row of two 64-bit hashes and a place. The first place of
    a window is a minimum, which tasks take before the shuffle, so a window
    that a large share of all documents holds never gathers in one task.
    """
    checkpoint_root(documents.sparkSession)
    hashes = F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), (F.trim(line) == "").alias("blank")))
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    inside = lambda i, name: [F.col("lines")[i + k][name] for k in range(WINDOW)]
    windows = (
        documents.select(row_key().alias("key"), hashes.alias("lines"))
        .filter(F.size("lines") >= WINDOW)
        .select("key", F.explode(F.transform(starts, lambda i: F.struct(
            i.alias("line"), F.xxhash64(*inside(i, "a")).alias("a"), F.xxhash64(*inside(i, "b")).alias("b"),
            (inside(i, "blank")[0] & inside(i, "blank")[1] & inside(i, "blank")[2]).alias("blank")))).alias("w"))
        .filter(~F.col("w.blank")).select("key", "w.line", "w.a", "w.b").checkpoint())
    place = F.struct("key", "line")
    first = (windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("first < last").select("a", "b", "first"))
    later = windows.join(first, ["a", "b"]).filter(place > F.col("first"))
    return later.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("line", F.col("line") + WINDOW - 1)))).alias("covered"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every row and column of ``documents``, ``text`` without repeated lines, with ``n_lines`` and ``n_removed``.

    Columns of those two names are replaced. Null texts have no lines and
    stay null; texts of fewer than three lines and windows of blank lines
    stay. Rows without an id, which come first, and rows that share one are
    documents of their own. Rows equal in id and text are one document,
    listed more than once: they lose the same lines.
    """
    covered = repeated_lines(documents).withColumnRenamed("key", "_key")
    kept = documents.drop("n_lines", "n_removed")
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), "covered")
    # The lines are split once, not for each one that is kept.
    text = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(F.transform(left, lambda i: lines[i]), "\n"))[0]
    return kept.withColumn("_own", row_key()).join(covered, F.col("_own") == F.col("_key"), "left").select(
        *[F.when(F.col("covered").isNull(), F.col("text")).otherwise(text).alias("text")
          if c == "text" else kept[c] for c in kept.columns],
        n_lines.alias("n_lines"), F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).alias("n_removed"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines: ``doc_id, n_lines, n_removed, text``."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "text")
