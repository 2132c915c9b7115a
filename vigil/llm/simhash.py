"""Near copies by SimHash: fingerprints of word shingles, linked where they differ in a few bits.

Fingerprints within `max_bits` bits of each other agree exactly on two of max_bits + 2 parts of their bits. So each
distinct fingerprint goes to one shard for every two parts, keyed by their value, and a BK-tree in each shard finds the
links. A shard returns one link for each fingerprint at most, to the first one that it reaches there; chains across
shards are then followed to the end. Copies with one fingerprint are one node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm.bk_tree import Forest
from vigil.llm.components import connected_components
from vigil.llm.frames import free_name
from vigil.llm.words import WHITE_SPACE, chunks
from vigil.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Shard entries that one task handles at once, about.
BUCKET_ROWS = 200_000
_SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SHINGLES_AT_ONCE = 100_000


def _shingle_hashes(text: str, width: int) -> Iterator[np.ndarray]:
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(len(words) - width + 1, 1)].tolist()
    ends = ends[min(width, len(words)) - 1 :].tolist()
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        cuts = map(slice, starts[i : i + _SHINGLES_AT_ONCE], ends[i : i + _SHINGLES_AT_ONCE])
        yield np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(_SEED)), np.uint64)


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """A signed 64-bit number: a bit is set if more than half the shingles' hashes have it. 0 for a text without words."""
    if not text.strip(WHITE_SPACE):
        return 0
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in _shingle_hashes(text, width):
        total += len(hashes)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text as a long; 0 for null and for texts without words."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, width) for part in chunks(texts) for t in part.to_pylist()], pa.int64())

    return fingerprints.asNondeterministic()(text)


def _shard_links(max_bits: int):
    def links(table: pa.Table) -> pa.Table:
        shard, prints = table["shard"].to_numpy(), table["print"].to_numpy()
        order = np.lexsort((prints, shard))
        shard, prints = shard[order], prints[order]
        root = Forest(shard, prints.view(np.uint64)).components(max_bits) if len(shard) else np.zeros(0, int)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": prints[linked], "b": prints[root[linked]]})

    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of `prints` (distinct, one column `print`) within max_bits bits."""
    parts = max_bits + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    mask = lambda i: (1 << edges[i + 1]) - (1 << edges[i])
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    pairs = [F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(signed(mask(i) | mask(j)))).alias("value")) for k, (i, j) in enumerate(combinations(range(parts), 2))]
    buckets = 1 + prints.count() * len(pairs) // BUCKET_ROWS
    sharded = prints.select("print", F.explode(F.array(*pairs)).alias("s")).select("print", F.xxhash64("s.k", "s.value").alias("shard"))
    shared = sharded.withColumn("bucket", F.pmod("shard", F.lit(buckets)))
    return shared.groupBy("bucket").applyInArrow(_shard_links(max_bits), "a long, b long")


def near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for each row of docs (doc_id, text).

    component_id is the smallest doc_id that is reachable over links, the row's own included. Null ids never are the
    smallest; a component without any id has null. Repeated rows stay.
    """
    return _components(materialize(docs.select("doc_id", fingerprint(F.col("text"), width).alias("print"))), max_bits)[0]


def _components(marked: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each marked row with its component, and one (print, doc_id) to keep for each component."""
    nodes = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("least")))
    roots = connected_components(link_fingerprints(nodes.select("print"), max_bits))
    nodes = nodes.join(roots, nodes["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    first = F.min_by(F.struct("print", F.col("least").alias("doc_id")), F.struct(F.col("least").isNull(), "least", "print"))
    groups = materialize(nodes.groupBy("root").agg(first.alias("kept")))
    named = nodes.join(groups, "root").select("print", F.col("kept.doc_id").alias("component_id"))
    return marked.join(named, "print").select("doc_id", "print", "component_id"), groups.select("kept.*")


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """docs with one row of each component: one with its smallest doc_id. All columns stay as they are."""
    marked = materialize(docs.select("doc_id", fingerprint(F.col("text"), width).alias("print")))
    kept = _components(marked, max_bits)[1].select(F.col("print").alias("kept_print"), F.col("doc_id").alias("kept_id"))
    own, place = free_name(docs, "print"), free_name(docs, "place")
    found = docs.withColumn(own, fingerprint(F.col("text"), width)).join(kept, (F.col(own) == F.col("kept_print")) & F.col("doc_id").eqNullSafe(F.col("kept_id")))
    numbered = found.withColumn(place, F.row_number().over(Window.partitionBy(own, "doc_id").orderBy(F.lit(1))))
    return numbered.where(F.col(place) == 1).select(*docs.columns)
