"""A join for keys of which a few may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it has this share of all rows. So there are never more than 100,000 common keys.
COMMON_SHARE = 1e-5


def join_by_frequency(rows: DataFrame, table: DataFrame, on: Sequence[str], times: str, how: str = "left") -> DataFrame:
    """Join `rows` with `table`, which holds each key once and in the column `times` how many rows have it.

    Entries of common keys are few and go to every task; the others are joined by a shuffle, in which no key has many
    rows. `rows` is read twice. how: left or inner.
    """
    total = table.agg(F.sum(times)).first()[0] or 0
    common = F.col(times) >= total * COMMON_SHARE
    often, seldom = table.where(common), table.where(~common)
    first = rows.join(F.broadcast(often), list(on))
    rest = rows.join(F.broadcast(often.select(*on)), list(on), "left_anti")
    return first.unionByName(rest.join(seldom, list(on), how))
