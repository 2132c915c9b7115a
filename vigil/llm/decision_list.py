"""Quality rules: an ordered list of learned threshold conjunctions that says which texts to reject.

Sequential covering: a rule grows one condition at a time on two thirds of the rows that no earlier rule covers, loses
its last conditions again where that does not hurt on the other third, and stays if it is precise enough there. The
list compiles into one conditional expression, so applying it is plain column arithmetic.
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

#: Texts with fewer words fail the base checks.
MIN_WORDS = 10
#: So do texts with a larger percentage of words in repeated windows.
MAX_REPEAT_PERCENT = 20
#: Most labelled rows that a list is learned from.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; the first that holds rejects a text, and a text that none covers is kept."""

    rules: tuple[Rule, ...]

    def fired(self, column: Callable[[str], Column]) -> Column:
        """Number of the first rule that holds, from 1; null if none does."""
        out = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            out = F.when(rule.expression(column), number).otherwise(out)
        return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, cuts: int, most: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are left."""
    inside, conditions = np.ones(len(bad), bool), ()
    while len(conditions) < most and (~bad[inside]).any():
        p, n = bad[inside].sum(), inside.sum()
        best = (1e-9, None)
        for name, values in table.items():
            here, flags = values[inside], bad[inside]
            order = np.argsort(here, kind="stable")
            at = thresholds(here, cuts)
            below = np.searchsorted(here[order], at, side="right")
            bad_below = np.concatenate(([0], np.cumsum(flags[order])))[below]
            for at_most, hit, all_in in ((True, bad_below, below), (False, p - bad_below, n - below)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hit > 0, hit * (np.log2(hit / all_in) - np.log2(p / n)), 0)
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), Condition(name, at_most, float(at[gain.argmax()])))
        if best[1] is None:
            break
        conditions += (best[1],)
        inside &= best[1].holds(table)
    return Rule(conditions)


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The start of the rule that is best on unseen rows, its precision and the bad rows it covers there."""
    found = []
    for length in range(len(rule.conditions), 0, -1):
        start = Rule(rule.conditions[:length])
        covered = start.holds(table)
        p, n = int(bad[covered].sum()), int(covered.sum())
        found.append(((p + 1) / (n + 2), start, p / max(n, 1), p))
    return max(found, key=lambda x: x[0])[1:] if found else (rule, 0.0, 0)


def learn_decision_list(
    table: dict[str, np.ndarray], keep: np.ndarray, min_precision: float = 0.9, min_covered: int = 3,
    most_rules: int = 24, most_conditions: int = 4, cuts: int = 64, seed: int = 7,
) -> DecisionList:
    """Learn which rows to reject (keep is false). Without enough rows of both kinds, the list is empty."""
    bad, rules, part = ~np.asarray(keep, bool), [], np.random.default_rng(seed).random(len(keep))
    left, misses = np.ones(len(bad), bool), 0
    while bad[left].sum() >= 2 * min_covered and len(rules) < most_rules and misses < 5:
        grow, test = left & (part < 2 / 3), left & (part >= 2 / 3)
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], cuts, most_conditions)
        rule, precision, covered = _prune(rule, {k: v[test] for k, v in table.items()}, bad[test])
        if precision >= min_precision and covered >= min_covered:
            rules.append(rule)
            left &= ~rule.holds(table)
        else:
            misses += 1
            part = np.random.default_rng(seed + misses).random(len(keep))
    return DecisionList(tuple(rules))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DecisionList:
    """Learn from `labels` (doc_id, quality: 1 to keep) over the texts' length-free statistics.

    Statistics cover whole texts. At most `rows` labelled rows are used, each a few numbers on the driver.
    """
    sample = labelled_sample(docs, labels, "quality", rows).select("doc_id", "target", text_statistics(F.col("text")).alias("s"))
    data = sample.select("doc_id", "target", *(F.col(f"s.{name}") for name in RATIOS)).toPandas()
    data = data.sort_values(["doc_id", "target", *RATIOS])
    return learn_decision_list({name: data[name].to_numpy() for name in RATIOS}, data["target"].to_numpy() == 1)


def apply_quality_rules(docs: DataFrame, rules: DecisionList, text: str = "text") -> DataFrame:
    """Every row of docs with a struct column `quality` (or _quality, if docs has one).

    It holds the counts and ratios of the text, `base_failed` (fewer than MIN_WORDS words, or too many words in repeated
    windows), `rule` (the first learned rule that rejects it, or null) and `kept`. Null and empty texts fail the base
    checks. Repeated rows stay, each with the same verdict.
    """
    name = free_name(docs, "quality")
    measured = docs.withColumn(name, text_statistics(F.col(text)))
    value = lambda field: F.col(name)[field]
    failed = (value("n_words") < MIN_WORDS) | (100 * value("n_repeat_words") > MAX_REPEAT_PERCENT * value("n_words"))
    measured = measured.withColumn(name, F.col(name).withField("base_failed", failed).withField("rule", rules.fired(value)))
    return measured.withColumn(name, F.col(name).withField("kept", ~value("base_failed") & value("rule").isNull()))
