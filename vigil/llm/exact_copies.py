"""Exact copies: rows with equal texts, within a batch and between a batch and a snapshot of earlier documents.

A snapshot never changes. It keeps a short digest of each text and, for each shard of digests, a static filter. A batch
first groups its own digests, then asks the filters which of them the snapshot may hold. Only texts whose digest occurs
twice, or passes a filter, are compared byte by byte; all others have no copy.

Null texts count as empty and are copies of one another. Rows that repeat an id count separately, and one of them stays.
A null id is less than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import binary_fuse
from vigil.llm.frequency_join import join_by_frequency
from vigil.session import materialize

#: Digests that one filter holds, on average.
FILTER_KEYS = 16_384


@dataclass(frozen=True)
class Snapshot:
    """Documents that don't change any more, their digests (doc_id, key, sha256, row), and filters (shard, filter)."""

    docs: DataFrame
    index: DataFrame
    filters: DataFrame
    shards: int


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _digests(docs: DataFrame) -> DataFrame:
    digests = docs.select("doc_id", F.xxhash64(_text()).alias("key"), F.unhex(F.sha2(_text(), 256)).alias("sha256"))
    return materialize(digests.withColumn("row", F.monotonically_increasing_id()))


def take_snapshot(docs: DataFrame) -> Snapshot:
    """Index documents (doc_id, text, any other columns) and build their filters."""
    index = _digests(docs)
    keys = materialize(index.select("key").distinct())
    shards = keys.count() // FILTER_KEYS + 1

    def build(shard: pa.Table) -> pa.Table:
        data = binary_fuse.build(shard["key"].to_numpy())
        return pa.table({"shard": shard["shard"][:1], "filter": pa.array([data], pa.binary())})

    sharded = keys.select(F.pmod("key", F.lit(shards)).alias("shard"), "key")
    return Snapshot(docs, index, materialize(sharded.groupBy("shard").applyInArrow(build, "shard long, filter binary")), shards)


def screen(keys: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Those of the distinct keys (key) that the snapshot may hold.

    Each shard's filter goes to the task that gets the shard's keys, before them. So no task holds more than a batch of
    rows and one filter, however large the snapshot.
    """
    shard = F.pmod("key", F.lit(snapshot.shards)).alias("shard")
    filters = snapshot.filters.select("shard", F.lit(None).cast("long").alias("key"), "filter")
    asked = keys.select(shard, "key", F.lit(None).cast("binary").alias("filter"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, data = None, None
        for batch in batches:
            shards, found = batch["shard"].to_numpy(), []
            bounds = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for start, stop in zip(bounds, bounds[1:]):
                own = batch.slice(start, stop - start)
                if own.num_rows and shards[start] != shard:
                    shard, data = shards[start], None
                if own.num_rows and own["filter"][0].is_valid:
                    data, own = own["filter"][0].as_py(), own.slice(1)
                if data is not None and own.num_rows:
                    asked = own["key"].to_numpy()
                    found.append(asked[binary_fuse.contains(data, asked)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["key"])

    return filters.union(asked).repartition("shard").sortWithinPartitions("shard", F.col("key").asc_nulls_first()).mapInArrow(probe, "key long")


def find_copies(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """One row for each row of the batch and of the snapshot: (doc_id, keep_id, group_size, kept, sha256).

    sha256 is the binary SHA-256 of the text. Of equal texts, the row with the largest id stays.
    """
    index = _digests(batch)
    new = materialize(index.groupBy("key").agg(F.count("*").alias("rows")))
    old = snapshot.index.groupBy("key").agg(F.count("*").alias("rows"))
    known = screen(new.select("key"), snapshot)
    # Positives meet the snapshot's exact digests. Copies within the batch and within the snapshot need no filter.
    shared = new.join(known, "key").join(old.withColumnRenamed("rows", "old_rows"), "key").select("key", (F.col("rows") + F.col("old_rows")).alias("rows"))
    repeated = new.where("rows > 1").union(old.where("rows > 1")).union(shared)
    suspects = materialize(repeated.groupBy("key").agg(F.max("rows").alias("rows")))

    texts = [docs.select("doc_id", _text().alias("text"), F.xxhash64(_text()).alias("key")) for docs in (batch, snapshot.docs)]
    compared = join_by_frequency(texts[0].union(texts[1]), suspects, ["key"], "rows", "inner")
    groups = compared.groupBy("key", "text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    groups = materialize(groups.where("group_size > 1").select("key", F.unhex(F.sha2("text", 256)).alias("sha256"), "group_size", "keep_id"))

    every = index.withColumn("is_new", F.lit(True)).union(snapshot.index.withColumn("is_new", F.lit(False)))
    rows = join_by_frequency(every, groups, ["key", "sha256"], "group_size")
    last = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    place = F.struct("is_new", "row")
    twins = rows.where(F.col("group_size").isNotNull() & last).groupBy("key", "sha256").agg(F.count("*").alias("twins"), F.max(place).alias("one"))
    rows = rows.join(twins.where("twins > 1").drop("twins"), ["key", "sha256"], "left")
    kept = F.col("group_size").isNull() | last & (F.col("one").isNull() | (F.col("one") == place))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), kept.alias("kept"), "sha256")
