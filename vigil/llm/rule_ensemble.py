"""Quality score: a sparse ensemble of rules from small trees, weighted by a lasso logistic regression.

Shallow trees are boosted on the labelled rows; every path from a root to a node becomes a rule. A logistic regression
with an L1 penalty keeps the few rules that carry the signal. The fitted model is a sum of weighted conditions, which
Spark evaluates as a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.frames import free_name, labelled_sample
from vigil.llm.rules import Condition, Rule, thresholds
from vigil.llm.statistics import RATIOS, text_statistics

#: Most labelled rows that a model is fitted on.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds: an intercept, and a weight for each rule that holds."""

    intercept: float
    weighted: tuple[tuple[float, Rule], ...]

    def score(self, column: Callable[[str], Column]) -> Column:
        """Probability of label 1."""
        odds = F.lit(self.intercept)
        for weight, rule in self.weighted:
            odds = odds + F.when(rule.expression(column), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def predict(self, table: dict[str, np.ndarray]) -> np.ndarray:
        odds = self.intercept + sum(w * rule.holds(table) for w, rule in self.weighted)
        return 1 / (1 + np.exp(-odds)) * np.ones(len(next(iter(table.values()))))


def _paths(table: dict[str, np.ndarray], cuts: dict[str, np.ndarray], residual: np.ndarray, depth: int, least: int):
    """Grow one regression tree; yield the conditions and rows of every node below the root."""
    open_nodes = [((), np.arange(len(residual)))]
    while open_nodes:
        path, rows = open_nodes.pop()
        if path:
            yield path, rows
        if len(path) == depth or len(rows) < 2 * least:
            continue
        r, best = residual[rows], (1e-7, None)
        for name, at in cuts.items():
            if not len(at):
                continue
            bins = np.searchsorted(at, table[name][rows])  # in bin i: above at[i - 1], at most at[i]
            n = np.bincount(bins, minlength=len(at) + 1).cumsum()[:-1]
            s = np.bincount(bins, r, minlength=len(at) + 1).cumsum()[:-1]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = s**2 / n + (r.sum() - s) ** 2 / (len(r) - n) - r.sum() ** 2 / len(r)
            gain = np.where((n >= least) & (len(r) - n >= least), gain, 0)
            if gain.max() > best[0]:
                best = (gain.max(), (name, float(at[gain.argmax()])))
        if best[1]:
            name, at = best[1]
            low = table[name][rows] <= at
            open_nodes += [((*path, Condition(name, True, at)), rows[low]), ((*path, Condition(name, False, at)), rows[~low])]


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps; the intercept is free."""
    x = np.column_stack([np.ones(len(y)), x])
    rate = 4 * len(y) / max(np.linalg.eigvalsh(x.T @ x)[-1], 1e-9)
    w = ahead = np.zeros(x.shape[1])
    for k in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(y)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        w, ahead = new, new + (k - 1) / (k + 2) * (new - w)
    return float(w[0]), w[1:]


def learn_rule_ensemble(
    table: dict[str, np.ndarray], label: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 5e-4,
    shrink: float = 0.3, cuts: int = 48, steps: int = 1500, seed: int = 7,
) -> RuleEnsemble:
    """Fit on rows labelled 0 or 1. With one label only, or no rows, the score is a constant."""
    y = np.asarray(label, float)
    start = (y.sum() + 1) / (len(y) + 2)
    if y.min(initial=1) == y.max(initial=0) or not len(y):
        return RuleEnsemble(float(np.log(start / (1 - start))), ())
    odds, random = np.full(len(y), np.log(start / (1 - start))), np.random.default_rng(seed)
    at = {name: thresholds(values, cuts) for name, values in table.items()}
    rules: dict[Rule, np.ndarray] = {}
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        some = np.flatnonzero(random.random(len(y)) < 0.7)
        nodes = list(_paths({k: v[some] for k, v in table.items()}, at, (y - chance)[some], depth, max(5, len(y) // 500)))
        for path, _ in nodes:
            rule = Rule(path)
            rules.setdefault(rule, rule.holds(table))
        parents = {path[:-1] for path, _ in nodes}
        for path, _ in (node for node in nodes if node[0] not in parents):
            rows = rules[Rule(path)]
            odds[rows] += shrink * (y - chance)[rows].sum() / max((chance * (1 - chance))[rows].sum(), 1e-3)
    distinct = {column.tobytes(): rule for rule, column in reversed(rules.items())}
    kept = list(dict.fromkeys(distinct.values()))
    if not kept:
        return RuleEnsemble(float(np.log(start / (1 - start))), ())
    intercept, weights = _lasso(np.column_stack([rules[r] for r in kept]).astype(float), y, penalty, steps)
    return RuleEnsemble(intercept, tuple((float(w), r) for w, r in zip(weights, kept, strict=True) if abs(w) > 1e-6))


def fit_quality_score(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on at most `rows` rows of `labels` (doc_id, quality: 0 or 1) and the statistics of their whole texts."""
    sample = labelled_sample(docs, labels, "quality", rows).select("doc_id", "target", text_statistics(F.col("text")).alias("s"))
    data = sample.select("doc_id", "target", *(F.col(f"s.{name}") for name in RATIOS)).toPandas()
    data = data.sort_values(["doc_id", "target", *RATIOS])
    return learn_rule_ensemble({name: data[name].to_numpy() for name in RATIOS}, data["target"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text") -> DataFrame:
    """Every row of docs with a column `quality_score` (or _quality_score, if docs has one), from 0 to 1.

    Null and empty texts are scored as texts without words. Repeated rows stay, each with the same score.
    """
    measured, name = free_name(docs, "statistics"), free_name(docs, "quality_score")
    out = docs.withColumn(measured, text_statistics(F.col(text)))
    return out.withColumn(name, model.score(lambda field: F.col(measured)[field])).drop(measured)
