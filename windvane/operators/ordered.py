"""Order-dependent steps (previous row, running maximum, running sum) that stay parallel.

A window partitioned only by a topic partition or a location would send a
whole partition, or a hot location holding a large share of all rows, to one
task. These helpers add a bucket column (a range of offsets or of time) to
the window's partition key, compute the step inside each bucket, and carry
the state across buckets with a small per-bucket summary: one row per
non-empty bucket, whose own window is tiny. The big side is already
partitioned by (group, bucket) when the summary is joined back, so the join
adds no second shuffle of it.

The input is read twice (rows and summary), so each helper first writes it
once to the checkpoint folder: upstream scans and parses run once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windvane.session import materialize


def offset_bucket(offset: Column, width: int = 1 << 20) -> Column:
    """Range of ``width`` consecutive offsets."""
    return F.floor(offset / F.lit(width)).cast("long")


def time_bucket(ts: Column, seconds: int = 3600) -> Column:
    """Range of ``seconds`` of time, aligned to the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, group: list[str], order: list[str], bucket: Column,
                  values: list[str], prefix: str = "prev_", descending: bool = False) -> DataFrame:
    """Add ``prev_<v>`` for each value: the values of the previous row in ``order`` within ``group``.

    With ``descending`` the order is reversed, so the columns hold the next
    row's values instead. ``bucket`` must not decrease along the order used.
    """
    b = "_bucket"
    df = materialize(df.withColumn(b, -bucket if descending else bucket))
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    inner = Window.partitionBy(*group, b).orderBy(*sort)
    packed = F.struct(*[F.col(v) for v in values])
    local = df.withColumn("_prev", F.lag(packed).over(inner)).withColumn(
        "_first", F.row_number().over(inner) == 1)
    pick = F.min_by if descending else F.max_by
    last = (df.groupBy(*group, b)
            .agg(pick(packed, F.struct(*order)).alias("_last")))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*group).orderBy(b))) \
        .select(*group, b, "_carry")
    joined = local.join(carry, on=[*group, b], how="left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.select(*df.columns, *[prev[v].alias(prefix + v) for v in values]).drop(b)


def with_running_max(df: DataFrame, group: list[str], order: list[str], bucket: Column,
                     value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` over the rows strictly before each row within ``group``."""
    b = "_bucket"
    df = materialize(df.withColumn(b, bucket))
    inner = Window.partitionBy(*group, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(inner))
    per_bucket = df.groupBy(*group, b).agg(F.max(value).alias("_bmax"))
    carry = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.partitionBy(*group).orderBy(b)
                                      .rowsBetween(Window.unboundedPreceding, -1))).select(*group, b, "_carry")
    joined = local.join(carry, on=[*group, b], how="left")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(name)).drop(b)


def with_running_sum(df: DataFrame, group: list[str], order: list[str], bucket: Column,
                     value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows up to and including each row within ``group``."""
    b = "_bucket"
    df = materialize(df.withColumn(b, bucket))
    inner = Window.partitionBy(*group, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.sum(value).over(inner))
    per_bucket = df.groupBy(*group, b).agg(F.sum(value).alias("_bsum"))
    carry = per_bucket.withColumn(
        "_carry", F.sum("_bsum").over(Window.partitionBy(*group).orderBy(b)
                                      .rowsBetween(Window.unboundedPreceding, -1))).select(*group, b, "_carry")
    joined = local.join(carry, on=[*group, b], how="left")
    return joined.select(*df.columns, (F.col("_local") + F.coalesce("_carry", F.lit(0))).alias(name)).drop(b)


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, shard_by: list[str],
          shards: int = 64, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group under ``order``, with their rank 1..k.

    Ranks first inside ``shards`` hash shards of each group, keeps k rows per
    shard, then ranks the at most ``shards * k`` survivors of each group, so no
    task sorts a whole large group. ``order`` must be a total order.
    """
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in shard_by]), F.lit(shards))
    staged = df.withColumn("_shard", shard)
    first = staged.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_shard").orderBy(*order))) \
        .filter(F.col("_r") <= k).drop("_r", "_shard")
    return first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))) \
        .filter(F.col(rank_name) <= k)
