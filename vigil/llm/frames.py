"""Helpers for tables of documents: free column names, folds by id, labelled samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores put before it until no column of df has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def fold(key: Column, folds: int) -> Column:
    """CRC-32 of the key's text modulo `folds`; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts with a 0/1 label: (doc_id, text, target), from at most `rows` rows of `labels`.

    Rows are taken in order of a hash of their id, so reruns take the same ones. Null ids and labels take no part, and
    a repeated label row counts once.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("double").alias("target"))
        .where("doc_id is not null and target in (0, 1)")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "target")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


#: Most rows of a table of short rows that is sent to every executor.
BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Callable[..., Column], how: str = "inner") -> DataFrame:
    """Join a table that is usually small: it is broadcast if it has at most BROADCAST_ROWS rows, and shuffled if not.

    Columns of `small` whose names `big` has already are left out of the result.
    """
    keyed = small.select([F.col(c).alias(f"small_{c}") for c in small.columns])
    renamed = {c: keyed[f"small_{c}"] for c in small.columns}
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    joined = big.join(F.broadcast(keyed) if few else keyed, on(big, renamed), how)
    taken = {c.lower() for c in big.columns}
    return joined.select(*(big[c] for c in big.columns), *(v.alias(c) for c, v in renamed.items() if c.lower() not in taken))
