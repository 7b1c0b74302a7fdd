"""A training corpus from raw documents, in five stages.

Documents of poor quality go, repeated lines are removed, one document of each
group of near-duplicates stays, documents with benchmark passages go, and the
sources are mixed to their target weights. Every stage is written as Parquet
below the shared checkpoint folder and read again, so a lost executor or a
restarted job costs one stage at most. The first stage numbers the rows, and
later ones remove and mix documents by that number, so rows without an id and
rows that share one are documents like all others. Other columns are kept,
whatever their names.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.decontaminate import contamination, is_contaminated
from windvane.llm.labels import fold
from windvane.llm.lines import drop_repeated_lines
from windvane.llm.mixing import WORD, mix_sources
from windvane.llm.near_duplicates import near_duplicates
from windvane.llm.quality import GOOD, fit_quality, score_quality
from windvane.session import bounded_broadcast, in_few_parts, job_folder, materialize
from windvane.sources.tables import read_table


#: The column with the number of a row; the last stage drops it.
ROW = "_corpus_row"


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the unique row number as ``doc_id``."""
    return docs.withColumn("doc_id", F.col(ROW)).drop(ROW)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose number is in ``dropped``."""
    return docs.join(bounded_broadcast(dropped.select(ROW).distinct()), ROW, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on four fifths of the labelled ones, does not reject, numbered."""
    network = fit_quality(docs, read_table(spark, folder, "labels"), fold("doc_id", 5) != 0)
    return score_quality(docs, network).filter(F.col("score") >= GOOD).select(
        *docs.columns, F.monotonically_increasing_id().alias(ROW))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated lines; those that held nothing else go."""
    counts = ["n_lines", "n_removed"]
    own = {c: f"_own_{c}" for c in counts if c in docs.columns}
    left = drop_repeated_lines(docs.withColumnsRenamed(own)).filter("n_removed = 0 or n_removed < n_lines")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).drop(*counts).withColumnsRenamed({v: k for k, v in own.items()}).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; one without an id only if none has one."""
    found = in_few_parts(materialize(near_duplicates(by_row(docs)).filter("doc_id <> component_id").select("doc_id", "component_id")))
    members = found.union(found.select("component_id", "component_id").distinct()).toDF(ROW, "component")
    named = in_few_parts(materialize(docs.select(ROW, "doc_id").join(members, ROW)))
    kept = named.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")).select(f"first.{ROW}")
    return without(docs, named.join(kept, ROW, "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    found = contamination(by_row(docs), read_table(spark, folder, "benchmark")).filter(is_contaminated())
    return without(docs, found.withColumnRenamed("doc_id", ROW))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: a row for each copy of a document, ``copy`` from 1, with the ``words`` taken of it.

    One document per source is taken in part; its last copy ends after its
    ``words``. Columns of those two names are replaced.
    """
    size, taken = F.col("_mix.size"), F.col("_mix.taken")
    mixed = mix_sources(by_row(docs)).filter("taken > 0").select(F.col("doc_id").alias(ROW), F.struct("size", "taken").alias("_mix"))
    copies = docs.drop("copy", "words").join(mixed, ROW).withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(taken / size))))
    words = F.least(size, taken - (F.col("copy") - 1) * size)
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), 1, words.cast("int")), " ")
    return copies.withColumn("words", words).withColumn(
        "text", F.when(F.col("words") < size, start).otherwise(F.col("text"))).drop(ROW, "_mix")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` in ``folder``."""
    out, docs = job_folder(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(out, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
