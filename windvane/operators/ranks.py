"""Exact percentiles of groups of any size, by counting ranks over ranges of values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windvane.session import materialize


def percentiles(df: DataFrame, group: list[str], value: str, percents: dict[str, int], width: int = 1 << 20) -> DataFrame:
    """``group`` and, for each named whole percent p, the smallest value that at least p% of the group do not exceed.

    ``value`` holds whole numbers; nulls don't count, and a group of nulls
    only gives no row. The values are first counted in ranges of ``width``,
    which tells in what range each percentile lies. Only the values in those
    ranges are then counted one by one. Both counts are hash aggregates, and
    what is put in order is at most a row for each range or for each value of
    a range, however many rows a group has.
    """
    slot = F.floor(F.col(value) / F.lit(width)).cast("long")
    rows = materialize(df.filter(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"), slot.alias("_slot")))
    in_order = Window.partitionBy(*group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, 0)
    ranges = rows.groupBy(*group, "_slot").agg(F.count("*").alias("_n")).withColumn("_until", F.sum("_n").over(in_order)).withColumn(
        "_all", F.sum("_n").over(Window.partitionBy(*group)))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p")) for name, p in percents.items()])
    rank = F.expr("(_all * _w.p + 99) div 100")
    targets = (ranges.withColumn("_w", F.explode(wanted)).withColumn("_rank", F.greatest(rank, F.lit(1)))
               .filter((F.col("_rank") <= F.col("_until")) & (F.col("_rank") > F.col("_until") - F.col("_n")))
               .select(*group, "_slot", F.col("_w.name").alias("_name"), (F.col("_rank") - F.col("_until") + F.col("_n")).alias("_rank")))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in [*group, "_slot"]]
    near = rows.alias("r").join(targets.alias("t"), same).select(*[f"r.{c}" for c in group], "_v", "_name", "_rank")
    each = near.groupBy(*group, "_name", "_rank", "_v").agg(F.count("*").alias("_n"))
    until = F.sum("_n").over(Window.partitionBy(*group, "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    reached = each.withColumn("_until", until).filter(F.col("_until") >= F.col("_rank"))
    return reached.groupBy(*group).agg(*[F.min(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in percents])
