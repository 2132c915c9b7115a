"""Approximate nearest neighbours by multi-index hashing.

Rotations learned on a sample turn vectors into binary codes whose bits tend to agree for near vectors. A code is split
into substrings, each with an index of its own. If two codes differ in at most r bits, one of their m substrings differs
in at most r // m, so probing the indexes for those finds every code within r bits. Original vectors rank what is found.

Rows are dealt into blocks of bounded size and queries into groups of bounded size. A task holds one block's indexes and
one group, and returns the nearest of its block; the nearest of all blocks follow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors that codes are learned from.
SAMPLE_ROWS = 10_000
BLOCK_ROWS, GROUP_QUERIES = 8192, 4096
#: Codes have at least so many bits, from as many rotations as that takes.
CODE_BITS, SUBSTRING_BITS = 256, 16
#: Share of the sample's true neighbours that lie within the radius which is searched first.
WITHIN = 0.985


@dataclass
class BinaryCodes:
    """The vectors' mean, one rotation after another, and the first search radius in bits."""

    mean: np.ndarray
    rotations: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Substrings of each vector's code, as unsigned 16-bit numbers."""
        bits = (vectors - self.mean) @ self.rotations > 0
        packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS))), axis=1)
        return np.ascontiguousarray(packed).view(np.uint16)


def learn_codes(sample: np.ndarray, k: int, bits: int = CODE_BITS, steps: int = 15, seed: int = 7) -> BinaryCodes:
    """Rotate vectors so that rounding to signs moves them least, from several random starts."""
    random, dims = np.random.default_rng(seed), sample.shape[1]
    mean, rotations = sample.mean(0), []
    centred = sample - mean
    for _ in range(-(-bits // dims)):
        turn = np.linalg.qr(random.normal(size=(dims, dims)))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(centred.T @ np.where(centred @ turn > 0, 1.0, -1.0))
            turn = u @ v
        rotations.append(turn)
    codes = BinaryCodes(mean, np.hstack(rotations))
    some = random.permutation(len(sample))[:256]
    squares = (sample**2).sum(1)
    near = np.argsort(squares - 2 * sample[some] @ sample.T, axis=1)[:, 1 : k + 1]
    packed = codes.encode(sample)
    apart = np.bitwise_count(packed[some][:, None] ^ packed[near]).sum(2, dtype=int)
    codes.radius = int(np.quantile(apart, WITHIN)) if apart.size else codes.rotations.shape[1]
    return codes


class MultiIndex:
    """An index over each substring of a block's codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.indexes = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from `code` in at most `radius` bits."""
        found = np.zeros(len(self.codes), bool)
        for part, (values, rows) in zip(code, self.indexes, strict=True):
            found |= (np.bitwise_count(values ^ part) <= radius // len(code))[rows]
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=int) <= radius]


def _unrepeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, hashes and vectors, with rows of equal id and hash once."""
    ids, hashes = table["id"].to_numpy(), table["hash"].to_numpy()
    _, first = np.unique(np.stack([ids, hashes]), axis=1, return_index=True)
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    return ids[first], hashes[first], vectors[first].astype(float)


def _search(codes: BinaryCodes, k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(rows):
            ids, _, vectors = _unrepeated(rows)
            index = MultiIndex(codes.encode(vectors))
            own_ids, hashes, wanted = _unrepeated(queries)
            for query, mark, vector, code in zip(own_ids, hashes, wanted, codes.encode(wanted), strict=True):
                radius, least = codes.radius, min(k, int((ids != query).sum()))
                while True:  # widen the search until it finds enough
                    found = index.within(code, radius)
                    found = found[ids[found] != query]
                    if len(found) >= least:
                        break
                    radius += len(code)
                score = np.sqrt(((vectors[found] - vector) ** 2).sum(1))
                best = found[order := np.lexsort((ids[found], score))[:k]]
                out.append((np.full(len(best), query), np.full(len(best), mark), ids[best], score[order]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, int)] * 3 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "hash", "id", "score"), columns, strict=True)))

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, `id`, score): the k nearest rows found for each row where is_query holds, nearest first.

    score is the Euclidean distance in double precision; ties go to the smaller id. A row is no neighbour of rows with its
    own id. Vectors that are null or zero, hold a null or non-finite component or have another length than most take no
    part, nor do rows without an id. A repeated row counts once. If there are fewer than k candidates, all are returned.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), value.alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("hash", F.xxhash64("vector"))
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking"))
    usual = sizes.orderBy(F.desc("rows"), "dims").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id} long, score double")
    rows = rows.where(F.size("vector") == usual["dims"])
    sample = rows.orderBy(F.xxhash64("id", "hash")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    codes = learn_codes(sample.combine_chunks().flatten().to_numpy().reshape(-1, usual["dims"]), k)

    blocks, groups = 1 + usual["rows"] // BLOCK_ROWS, 1 + usual["asking"] // GROUP_QUERIES
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("id", "hash", "vector", dealt(blocks).alias("block"), every(groups).alias("part"))
    asking = rows.where("asks").select("id", "hash", "vector", every(blocks).alias("block"), dealt(groups).alias("part"))
    found = asking.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(_search(codes, k), "query_id long, hash long, id long, score double")
    order = Window.partitionBy("query_id", "hash").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
