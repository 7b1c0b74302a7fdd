"""Mixing the sources of a corpus to target weights by pivotal rounding.

Every source gets a target, in words, and so every document of it the same
expected number of copies. Whole copies are certain; the fractions are
rounded together. Two documents with fractional copies trade words, up or
down at random so that neither is favoured, until one of them is whole; the
other meets the next. What a block of documents leaves over, one fraction,
goes on to the next level of a tree of blocks, up to one document per source,
which is taken in part. Each source thus meets its target to the word, while
each document keeps its expected share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.session import materialize
from windvane.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Documents, or leftovers, that one step of the tree rounds together, on average.
BLOCK = 128


def ranked_sources(sized: DataFrame) -> DataFrame:
    """``source, source_size, documents, rank``: sources numbered from 0 by code point, null last."""
    order = F.col("source").asc_nulls_last()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranged = materialize(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    # One row for each partition, not for each source, meets in the last window.
    before = ranged.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1 + F.col("before")
    return ranged.join(before, "part").select("source", "source_size", "documents", rank.alias("rank"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, documents, target``: how many words the mix takes of each source.

    The sources share ``share`` times all words by weight; weights repeat over
    the ranked sources. No target exceeds ``most`` times its source; the
    excess goes to the others by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = materialize(ranked_sources(sized).withColumn("weight", weight))
    limit = most * F.col("source_size")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:  # the words per unit of weight rise with every source that is full, until no other is
        over = limit <= level * F.col("weight")
        n, taken, free = sources.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if n == full or not free:
            break
        level, full = (total - (taken or 0.0)) / free, n
    return sources.select("source", "source_size", "documents",
                          F.least(limit, level * F.col("weight")).cast("double").alias("target"))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _trade(state: Column, new: Column) -> Column:
    """One pivotal step: the document left over so far meets a new one, and one of the two is settled."""
    def settle(t: Column) -> Column:
        old_p = F.when(t["up"], state["left"]["p"] + t["gain"] / state["left"]["size"]) \
            .otherwise(state["left"]["p"] - t["loss"] / state["left"]["size"])
        new_p = F.when(t["up"], new["p"] - t["gain"] / new["size"]).otherwise(new["p"] + t["loss"] / new["size"])
        old_whole = F.when(t["up"], t["gain"] >= (1 - state["left"]["p"]) * state["left"]["size"]) \
            .otherwise(t["loss"] >= state["left"]["p"] * state["left"]["size"])
        old = state["left"].withField("p", F.when(old_whole, F.when(t["up"], 1.0).otherwise(0.0)).otherwise(old_p))
        other = new.withField("p", F.when(old_whole, new_p).otherwise(F.when(t["up"], 0.0).otherwise(1.0)))
        return F.struct(F.concat(state["settled"], F.array(F.when(old_whole, old).otherwise(other))).alias("settled"),
                        F.when(old_whole, other).otherwise(old).alias("left"))

    left = state["left"]
    chance = F.shiftrightunsigned(F.xxhash64(left["row"], new["row"], F.lit("mix")), 11) / F.lit(float(1 << 53))
    gain = F.least((1 - left["p"]) * left["size"], new["p"] * new["size"])
    loss = F.least(left["p"] * left["size"], (1 - new["p"]) * new["size"])
    return _let(F.struct(gain.alias("gain"), loss.alias("loss"), chance.alias("chance")), lambda t: _let(
        t.withField("up", t["chance"] * (t["gain"] + t["loss"]) < t["loss"]), settle))


def round_together(fractions: DataFrame) -> DataFrame:
    """Rounds ``p`` of every row (``source, n, x``: struct of row, size, p and more) to 0 or 1, but for one row per source.

    ``n`` is the number of rows of the source at most and ``row`` tells them
    apart, so blocks stay small whatever the ids are. The sum of ``size * p`` over a source
    stays as it is.
    """
    most = fractions.agg(F.max("n")).first()[0] or 0
    settled = []
    while True:
        blocks = F.ceil(F.col("n") / BLOCK)
        gathered = fractions.groupBy("source", blocks.alias("n"), F.pmod(F.xxhash64("x.row"), blocks).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct(F.xxhash64("x.row", F.lit("order")).alias("order"), "x"))).alias("all"))
        rows = F.col("all")["x"]
        start = F.struct(F.slice(rows, 1, 0).alias("settled"), rows[0].alias("left"))
        level = materialize(gathered.select("source", "n", F.aggregate(
            F.slice(rows, F.lit(2), F.size(rows)), start, _trade).alias("done")))
        settled.append(level.select("source", F.explode("done.settled").alias("x")))
        fractions = level.select("source", "n", F.col("done.left").alias("x"))
        if most <= BLOCK:
            break
        most = -(-most // BLOCK)
    for level in settled:
        fractions = fractions.select("source", "x").union(level)
    return fractions.select("source", "x")


#: Equal rows that are spelled out at once.
EQUAL_ROWS = 1 << 16


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, source, size, source_size, target, taken``.

    ``size`` counts the words of the text and ``taken`` those in the mix,
    repeats included: a multiple of the size, except for one document per
    source. Null and empty texts have size 0 and nothing is taken of them. A
    null source is a source of its own. Repeated rows are documents of their
    own. What is taken depends on the rows alone, not on their order or how
    they are stored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Equal rows are one unit: the whole documents of their joint share are dealt out at once, one fraction is left to round.
    sized = materialize(documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size"))
                        .groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("rows")))
    totals = sized.select("source", (F.col("size") * F.col("rows")).alias("size"))
    targets = materialize(source_targets(totals, weights, share, most)).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("rate", rate)
    targets = F.broadcast(targets) if targets.count() <= 100_000 else targets
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    more = F.col("rows") * (F.col("rate") - F.floor("rate"))
    units = sized.join(targets, of_source).select("source", F.col("documents").alias("n"), F.struct(
        F.xxhash64("doc_id", "source", "text_hash", "size").alias("row"), "doc_id", "size", (more - F.floor(more)).alias("p"),
        F.floor(more).alias("whole"), "rows").alias("x"))
    open_ = (F.col("x.size") > 0) & (F.col("x.p") > 0)
    rounded = round_together(units.filter(open_)).withColumn("open", F.lit(1))
    every = rounded.unionByName(units.filter(~open_).select("source", "x", F.lit(0).alias("open")))
    shares = F.array(F.struct(F.col("x.whole").alias("rows"), F.col("x.size").alias("extra")),
                     F.struct(F.col("open").cast("long").alias("rows"), F.round(F.col("x.size") * F.col("x.p")).cast("long").alias("extra")),
                     F.struct((F.col("x.rows") - F.col("x.whole") - F.col("open")).alias("rows"), F.lit(0).cast("long").alias("extra")))
    dealt = every.select("source", "x.doc_id", "x.size", F.explode(F.filter(shares, lambda s: s["rows"] > 0)).alias("s"))
    parts = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("s.rows") - 1) / EQUAL_ROWS))))
    each = parts.withColumn("row", F.explode(F.sequence(F.lit(1), F.least(F.lit(EQUAL_ROWS), F.col("s.rows") - F.col("part") * EQUAL_ROWS))))
    return each.join(targets, of_source).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.floor("rate") + F.col("s.extra")).alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in the mix: ``doc_id, size, source_size, target, taken``."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
