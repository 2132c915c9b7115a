"""Conjunctions of threshold conditions over numeric statistics, as numpy masks and as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """`name` is at most (or else above) `threshold`."""

    name: str
    at_most: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.name] <= self.threshold) == self.at_most

    def expression(self, column: Callable[[str], Column]) -> Column:
        value = column(self.name)
        return value <= F.lit(self.threshold) if self.at_most else value > F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.name} {'<=' if self.at_most else '>'} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """Holds where all its conditions hold; without conditions, everywhere."""

    conditions: tuple[Condition, ...]

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        rows = len(next(iter(table.values())))
        return np.logical_and.reduce([np.ones(rows, bool), *(c.holds(table) for c in self.conditions)])

    def expression(self, column: Callable[[str], Column]) -> Column:
        return reduce(Column.__and__, (c.expression(column) for c in self.conditions), F.lit(True))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) or "always"


def thresholds(values: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` cut points midway between distinct values, at even shares of the rows."""
    distinct = np.unique(values)
    if len(distinct) > most:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, most + 1), method="nearest"))
    return (distinct[1:] + distinct[:-1]) / 2
