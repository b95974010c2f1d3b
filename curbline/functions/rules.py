"""Row validation against an ordered list of rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

VALID = "Valid"


@dataclass(frozen=True)
class Rule:
    """A validation rule. A row fails it if the SQL condition ``requires`` is false or null."""

    name: str
    label: str
    requires: str

    @property
    def broken(self) -> Column:
        return expr(f"({self.requires}) IS NOT TRUE")


def first_failed_rule(rules: Sequence[Rule], passed: str = VALID) -> Column:
    """Return the label of the first rule a row fails, or ``passed`` if none fail. Never null."""
    if not rules:
        return lit(passed)
    label_expr = when(rules[0].broken, rules[0].label)
    for rule in rules[1:]:
        label_expr = label_expr.when(rule.broken, rule.label)
    return label_expr.otherwise(passed)


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return a filter for rows that pass every rule, in a form that allows predicate pushdown."""
    return expr(" AND ".join(f"({rule.requires})" for rule in rules) or "true")
