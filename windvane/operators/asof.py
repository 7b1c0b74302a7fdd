"""The latest row of another table at or before each row, for hot groups too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windvane.operators.ordered import time_bucket
from windvane.session import materialize


def latest_before(left: DataFrame, right: DataFrame, group: list[str], at: str, since: str, prefer: list[str],
                  strictly: bool = False, seconds: int = 600) -> DataFrame:
    """Every row of ``left`` with ``latest``, the row of ``right`` (a struct without ``group``) that held at its time.

    That is, among the rows of the same ``group``, the one with the largest
    ``since`` at or before ``at`` (before it only, if ``strictly``), and the
    largest ``prefer`` of those; null if there is none. Rows with a null in
    ``group`` or ``at`` have none either.

    Time is cut into slots of so many ``seconds``. In each slot the rows of
    ``right`` become spans that follow each other, the first of them carried
    over from earlier slots, and each row of ``left`` meets the spans of its
    slot. ``left`` is never put in order, so a group with most of the rows is
    a skewed join, whose partitions Spark splits, and not one large sort.
    """
    shift = F.expr("interval 1 microsecond") if strictly else F.expr("interval 0 microseconds")
    fields = [c for c in right.columns if c not in group]
    rows = right.filter(F.col(since).isNotNull()).select(
        *group, (F.col(since) + shift).alias("_from"), F.struct(*fields).alias("latest"))
    order = F.struct(*[F.col(f"latest.{p}") for p in [since, *prefer]])
    # Of rows since the same time only the preferred one ever holds.
    rows = materialize(rows.withColumn("_slot", time_bucket(F.col("_from"), seconds)).groupBy(*group, "_slot", "_from").agg(
        F.max_by("latest", order).alias("latest")))
    left = materialize(left.withColumn("_slot", time_bucket(F.col(at), seconds)))

    last = rows.groupBy(*group, "_slot").agg(F.max_by("latest", "_from").alias("_last"))
    asked = left.select(*group, "_slot").distinct().withColumn("_last", F.lit(None).cast(last.schema["_last"].dataType))
    slots = last.unionByName(asked).groupBy(*group, "_slot").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(*group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.timestamp_micros(F.col("_slot") * F.lit(seconds * 1_000_000))
    carried = slots.select(*group, "_slot", begins.alias("_from"), F.last("_last", ignorenulls=True).over(earlier).alias("latest"))
    carried = carried.filter(F.col("latest").isNotNull()).withColumn("_own", F.lit(0))
    following = Window.partitionBy(*group, "_slot").orderBy("_from", "_own")
    spans = carried.unionByName(rows.withColumn("_own", F.lit(1))).withColumn("_to", F.lead("_from").over(following)).drop("_own")

    def meets(c: str) -> Column:
        return F.col(f"l.{c}") == F.col(f"s.{c}")

    held = (F.col(f"l.{at}") >= F.col("s._from")) & (F.col("s._to").isNull() | (F.col(f"l.{at}") < F.col("s._to")))
    joined = left.alias("l").join(spans.alias("s"), [*map(meets, [*group, "_slot"]), held], "left")
    return joined.select(*[F.col(f"l.{c}") for c in left.columns if c != "_slot"], "s.latest")
