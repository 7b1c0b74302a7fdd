"""Quality rules kept as a ledger, so that policies can change without reading the texts again.

Every text is measured once, and every rule is tested on its measurements.
The ledger holds the measurements and one bit for each rule that failed. A
policy is a set of rules: a document is kept if none of their bits is set, so
a new policy, or the question what a rule alone costs, needs the ledger only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.words import SPACED, Texts, mix, slices, split_lines, split_words
from windvane.sources.tables import read_table

#: Words of a passage that counts as repeated if it stands twice in a text.
PASSAGE = 8
SYMBOLS = b"#*$%&|<>"

#: What is measured of each text.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations"]

#: When a text fails a rule. A rule's bit is its place here, so new rules go to the end and old ones stay.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "exclamations": "2 * n_exclamations > n_words",
}

#: Rules of each version of the policy; a version that was used is never changed.
POLICIES = {
    1: ["few_words", "repeated_passages"],
    2: ["few_words", "repeated_passages", "symbols", "repeated_lines", "short_words", "long_words", "exclamations"],
}


def _per_row(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many flags are set between the borders of each row."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[borders])


def _again(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For spans given by row and hash: whether each stands twice or more in its row, and whether it is a later one."""
    keys = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def measure(texts: Texts) -> list[np.ndarray]:
    """``MEASURES`` of each row of a slice of texts."""
    inside = SPACED.tables()[0][texts.data]
    words, lines = split_words(texts, SPACED), split_lines(texts)
    begins = (texts.data & 0xC0) != 0x80
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_row = lines.row_of()
    _, later = _again(line_row[with_word], lines.hashes[with_word])
    at, passages = words.windows(PASSAGE)
    repeated = at[_again(words.row_of()[at], passages)[0]]
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    change[repeated] += 1
    change[repeated + PASSAGE] -= 1
    rows = len(texts.borders) - 1
    return [words.counts(), _per_row(inside & begins, texts.borders),
            _per_row(np.isin(texts.data, list(SYMBOLS)), texts.borders),
            np.bincount(line_row[with_word][later], minlength=rows), _per_row(np.cumsum(change[:-1]) > 0, words.rows),
            np.bincount(line_row[with_word], minlength=rows), _per_row(texts.data == ord("!"), texts.borders)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            found = [pa.array(m, pa.int64()) for m in measure(texts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"][texts.first:texts.last], *found], ["doc_id", *MEASURES])


def rule_ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``MEASURES`` and ``failed`` (a bit for each rule) of every document.

    Words are runs without ASCII white space. A null text has no words and no
    lines, like an empty one. Rows without an id and rows that share one are
    measured like all others; other columns are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    measured = documents.select("doc_id", "text").mapInArrow(
        _measured, f"doc_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    bits = [F.when(F.expr(test), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, test in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def policy_bits(version: int) -> int:
    """The bits of the rules that a policy tests."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def fails(version: int) -> Column:
    """Whether a row of the ledger fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(version))) != 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: ``rule, n_failed, n_only``.

    ``n_only`` counts the documents that no other rule of the policy rejects:
    those that would be kept without this one. The ledger is first reduced to
    a count for each combination of failed bits.
    """
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_bits(version))).alias("failed")).agg(
        F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[version]])
    each = combinations.select("failed", "n", F.explode(rules).alias("r")).select("failed", "n", "r.*")
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias
    return each.groupBy("rule").agg(count(F.col("failed").bitwiseAND(F.col("bit")) != 0)("n_failed"),
                                    count(F.col("failed") == F.col("bit"))("n_only"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document, with the verdicts of the first and the latest policy."""
    return rule_ledger(read_table(spark, folder, "documents")).withColumn("base_failed", fails(1)).withColumn(
        "kept", ~fails(max(POLICIES)))
