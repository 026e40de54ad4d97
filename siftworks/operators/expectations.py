"""Data quality rules, evaluated together in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.operators.frames import require_columns


class RuleResult(NamedTuple):
    """The result of one rule. ``observed`` counts violating rows, or distinct values for 'distinct_count'."""

    rule: str
    column_name: str
    n_checked: int
    observed: int
    success: bool


@dataclass(frozen=True)
class Rule:
    """An expectation on one column. All rules except 'not_null' ignore null values."""

    name: str
    column: str
    arguments: tuple[Any, ...] = ()
    allowed_percent: int = 0


def not_null(column: str) -> Rule:
    """Expect no null values."""
    return Rule("not_null", column)


def unique(column: str) -> Rule:
    """Expect unique values. Every occurrence of a duplicated value counts as a violation."""
    return Rule("unique", column)


def length_between(
    column: str, min_length: int, max_length: int, allowed_percent: int = 0
) -> Rule:
    """Expect lengths in code points within the inclusive range, tolerating ``allowed_percent`` violations."""
    return Rule("length", column, (min_length, max_length), allowed_percent)


def in_set(column: str, values: Sequence[str]) -> Rule:
    """Expect every value to be one of ``values``."""
    return Rule("in_set", column, tuple(values))


def distinct_at_least(column: str, min_count: int) -> Rule:
    """Expect at least ``min_count`` distinct values."""
    return Rule("distinct_count", column, (min_count,))


def validate(
    df: DataFrame, rules: Sequence[Rule], dataset_name: str
) -> list[RuleResult]:
    """Evaluate the rules against ``df``. Raises ``InputError`` listing any missing columns."""
    require_columns(df, dict.fromkeys(rule.column for rule in rules), dataset_name)
    checked_counts = [
        F.count(F.lit(1) if rule.name == "not_null" else rule.column) for rule in rules
    ]
    metrics = df.agg(
        *checked_counts, *[_observed_count(df, rule) for rule in rules]
    ).first()
    return [
        RuleResult(
            rule.name,
            rule.column,
            n_checked,
            observed,
            _passes(rule, n_checked, observed),
        )
        for rule, n_checked, observed in zip(
            rules, metrics[: len(rules)], metrics[len(rules) :]
        )
    ]


def markdown_summary(results: Sequence[RuleResult], title: str) -> str:
    """Render a Markdown report with the overall status, the pass count and one line per rule."""
    n_passed = sum(result.success for result in results)
    lines = [
        f"- {'pass' if result.success else 'FAIL'}: `{result.rule}` on `{result.column_name}`"
        f" (observed {result.observed}, checked {result.n_checked})"
        for result in results
    ]
    status = "passed" if n_passed == len(results) else "failed"
    headline = f"**Suite {status}**: {n_passed} of {len(results)} rules pass."
    return "\n".join([f"# {title}", "", headline, "", *lines, ""])


def _observed_count(df: DataFrame, rule: Rule) -> Column:
    value = F.col(rule.column)
    if rule.name == "not_null":
        return F.count_if(value.isNull())
    if rule.name == "length":
        return F.count_if(~F.length(value).between(*rule.arguments))
    if rule.name == "in_set":
        return F.count_if(~value.isin(*rule.arguments))
    if rule.name == "distinct_count":
        return F.count_distinct(value)
    duplicates_df = (
        df.filter(value.isNotNull()).groupBy(value).count().filter(F.col("count") > 1)
    )
    return F.coalesce(duplicates_df.agg(F.sum("count")).scalar(), F.lit(0))


def _passes(rule: Rule, n_checked: int, observed: int) -> bool:
    if rule.name == "distinct_count":
        return observed >= rule.arguments[0]
    return 100 * observed <= rule.allowed_percent * n_checked
