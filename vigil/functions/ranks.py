"""Exact order statistics over grouped, weighted values without one task per group.

``percentile`` and ``median`` buffer every value of a group inside one task,
and one dataset column may hold a third of all rows.  Here values are first
reduced to value counts (combined map-side), then range-partitioned on
``(group, value)`` so even a hot group is spread over many tasks.  A tiny
table of per-partition totals gives each partition its offset, and a running
sum inside each partition gives every distinct value its 0-based rank range
``[lo, lo + n)`` within its group.  A target position is then found by a
conditional aggregate keyed by group, which also combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_ranges(counts: DataFrame, group: list[str], value: str, weight: str = "n") -> DataFrame:
    """Add ``lo``: the 0-based rank of the first copy of ``value`` within its group.

    ``counts`` holds one row per distinct ``(group, value)`` with its count in
    ``weight``.  The range-partitioned copy is checkpointed so that the
    partition totals and the running sums see the same partitioning.
    """
    from vigil.session import materialize

    keys = [*group, value]
    parted = materialize(counts.repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()))
    totals = parted.groupBy("__part").agg(F.sum(weight).alias("__pn"))
    offsets = totals.withColumn(
        "__poff",
        F.coalesce(
            F.sum("__pn").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("__pn")
    local = parted.withColumn(
        "__lcum",
        F.coalesce(
            F.sum(weight).over(
                Window.partitionBy("__part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    placed = local.join(F.broadcast(offsets), "__part").withColumn("__g", F.col("__poff") + F.col("__lcum"))
    starts = placed.groupBy(*group).agg(F.min("__g").alias("__gs"))
    return (
        placed.join(starts, group)
        .withColumn("lo", (F.col("__g") - F.col("__gs")).cast("bigint"))
        .drop("__part", "__poff", "__lcum", "__g", "__gs")
    )


def value_at(lo: Column, n: Column, value: Column, position: Column) -> Column:
    """Aggregate: the value whose rank range holds ``position`` (use inside ``groupBy().agg``)."""
    return F.max(F.when((lo <= position) & (position < lo + n), value))
