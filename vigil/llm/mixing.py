"""Mixing sources to target weights: how often each document is taken so that every source meets its share of words.

Targets come from a water-filling rule over one row per source. Within a source, documents lie in the order of a hash.
Running totals over blocks of that order, and then inside one block, show where the last, partial pass ends. No source
is ever sorted in one task, and texts are never shuffled.

Rows that are repeated share their key, so the mix treats them alike. Null sources form a source of their own. Texts
that are null or empty have size 0. Columns of the input beside doc_id, text and source play no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.frames import free_name, join_small
from vigil.session import materialize

#: A source's random order is cut into 2 to this power blocks, of which one is put in order.
BLOCK_BITS = 14
_KEY_BITS = 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int, share: float) -> DataFrame:
    """Target words of each source, from rows (source, source_size).

    Sources in the order of their code points, null last, take the weights in turn and divide `share` of all words. No
    target exceeds `most_epochs` times its source: what lies above goes to the other sources, again by weight. The level
    at which this settles follows from sums over the sources sorted by how soon they fill up.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = sizes.select("source", "source_size", F.get(F.array(*map(F.lit, map(float, weights))), turn).alias("weight"))
    ranked = ranked.withColumn("most", F.col("source_size") * float(most_epochs))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    above, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(above), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    settled = ranked.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full") | final.isNull(), F.col("most")).otherwise(final * F.col("weight"))
    return settled.select("source", "source_size", target.alias("target"))


def measure_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """One narrow row for each row of docs: (doc_id, source, key, size), written to the shared folder and read back."""
    return materialize(docs.select("doc_id", "source", order_key(seed).alias("key"), word_count(F.col("text")).alias("size")))


def order_key(seed: int = 42) -> Column:
    """Place of a document in its source's random order: a hash of its id and text."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def plan_sources(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3, share: float = 1.0
) -> DataFrame:
    """One row per source: (source, source_size, target, passes, last_key).

    The mix takes every document of the source `passes` times, and those with a key up to last_key once more. The keys'
    range is cut into equal blocks; running totals over the blocks' sums find the one block in which the target is
    reached, and only that block's documents are put in order. The last document is in if that ends nearer the target.
    """
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    block = F.shiftright("key", _KEY_BITS - BLOCK_BITS)
    blocks = materialize(sized.groupBy("source", block.alias("block")).agg(F.sum("size").alias("block_size")))
    totals = blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(totals, weights, most_epochs, share).withColumn("passes", passes.cast("long"))
    targets = materialize(targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    cut = join_small(starts, targets.select("source", "rest"), same).where("start < rest and rest <= start + block_size")
    inside = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    near = join_small(sized.withColumn("b", block), cut, lambda a, c: same(a, c) & (a["b"] == c["block"]))
    near = near.withColumn("end", F.col("start") + F.sum("size").over(inside))
    first = F.try_subtract(F.shiftleft(F.col("block"), _KEY_BITS - BLOCK_BITS), F.lit(1))  # null: no key lies before
    last = near.groupBy("source").agg(F.coalesce(F.max(F.when(F.col("end") - F.col("size") / 2 <= F.col("rest"), F.col("key"))), F.min(first)).alias("last_key"))
    return materialize(join_small(targets.drop("rest"), last, same, "left"))


def mix_sources(rows: DataFrame, plan: DataFrame, key: str = "key") -> DataFrame:
    """Each row with its source's size and target and, last, `copies`, how often the mix takes it.

    rows: with columns source and `key`. Underscores go before a name that rows has already.
    """
    names = {c: free_name(rows, c) for c in ("source_size", "target", "passes", "last_key", "copies")}
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    mixed = join_small(rows, plan.withColumnsRenamed(names), same, "left")
    again = F.coalesce((F.col(key) <= F.col(names["last_key"])).cast("long"), F.lit(0))
    return mixed.withColumn(names["copies"], F.col(names["passes"]) + again).drop(names["passes"], names["last_key"])
