"""Row numbering inside very large, skewed groups.

A plain ``row_number()`` over ``partitionBy(object_key)`` sends a whole object
to one task, and one object may hold a third of all lines.  Instead lines are
cut into fixed-size blocks of ``line_no``: a per-block count (partial
aggregation, so map-side combined), a running sum of block counts per object
(one row per block, tiny), and a ``row_number()`` inside each block.  No group
ever holds more than one block, and the final join is co-partitioned with the
block window so the large side is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize, store

DEFAULT_BLOCK = 1 << 13


def block_of(order: str, block: int = DEFAULT_BLOCK) -> Column:
    """The block that a row's place ``order`` lies in."""
    return F.floor(F.col(order) / F.lit(block))


def number_rows(
    df: DataFrame,
    group: str,
    order: str,
    keep: str,
    out: str = "row_no",
    first_of: str | None = None,
    block: int = DEFAULT_BLOCK,
    read_first: Callable[[Column], Column] = lambda first: first,
    facts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Number the rows where boolean column ``keep`` holds, 1-based per ``group`` in ``order``.

    Returns ``(numbered, totals)``.  ``numbered`` holds only the kept rows with
    a new bigint column ``out``; ``totals`` has one row per group with the
    kept-row count ``kept_rows``.  When ``first_of`` names a column, both also
    carry ``first_<first_of>``: that column's value at the group's first kept
    row, as ``read_first`` reads it.  ``numbered`` also carries the columns of
    ``facts``, a table of one row per group.  Both come with the small table of
    blocks, so no row is moved for them.  ``order`` must be a non-negative
    integer, unique within a group.
    """
    kept = df.filter(F.col(keep)).withColumn("__blk", block_of(order, block))
    aggs = [F.count(F.lit(1)).alias("__n")]
    if first_of:
        aggs.append(F.min_by(F.col(first_of), F.col(order)).alias("__first"))
    counts = kept.groupBy(group, "__blk").agg(*aggs)
    running = Window.partitionBy(group).orderBy("__blk")
    offsets = counts.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    per_group = Window.partitionBy(group)
    if first_of:
        offsets = offsets.withColumn(
            f"first_{first_of}",
            F.first(F.col("__first")).over(running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        ).withColumn(f"first_{first_of}", read_first(F.col(f"first_{first_of}")))
    # Both results need the blocks, and finding them reads all rows.
    offsets = store(offsets.withColumn("kept_rows", F.sum("__n").over(per_group)))
    carried = [f"first_{first_of}"] if first_of else []
    totals = offsets.filter(F.col("__off") == 0).select(group, "kept_rows", *carried)
    if facts is not None:
        offsets = offsets.join(facts, group, "left")
        carried += [c for c in facts.columns if c != group]
    ranked = kept.withColumn("__r", F.row_number().over(Window.partitionBy(group, "__blk").orderBy(order)))
    numbered = (
        ranked.join(offsets.select(group, "__blk", "__off", *carried), [group, "__blk"], "inner")
        .withColumn(out, (F.col("__off") + F.col("__r")).cast("bigint"))
        .drop("__blk", "__off", "__r")
    )
    return numbered, totals


def global_row_number(df: DataFrame, order: list, out: str = "line_no") -> DataFrame:
    """1-based position of every row in a total order, without a single-partition window.

    Rows are range-partitioned by ``order`` and written with the number of
    their partition, so that a later change of partitions can't mix them up.  A
    tiny table of per-partition counts gives each partition its offset, and rows
    are numbered inside their partition.  ``order`` must be a total order (end
    it with a unique column).
    """
    sorted_df = materialize(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    counts = sorted_df.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__n")
    local = sorted_df.withColumn("__r", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(out, (F.col("__off") + F.col("__r")).cast("int"))
        .drop("__part", "__off", "__r")
    )
