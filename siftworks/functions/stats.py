"""Numeric column expressions and tail probabilities for statistical tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_FLOOR = 1e-15


def is_finite(value: Column) -> Column:
    """Return whether the value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip_probability(prob: Column) -> Column:
    """Clip a probability away from 0 and 1 so that its logarithm is finite."""
    return F.least(
        F.greatest(prob, F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR)
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_argmax(scores: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum score."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def max_softmax(scores: Column) -> Column:
    """Return the maximum softmax probability. Numerically stable for large scores."""
    initial = F.struct(F.array_max(scores).alias("top"), F.lit(0.0).alias("total"))
    return F.aggregate(
        scores,
        initial,
        lambda acc, score: acc.withField("total", acc.total + F.exp(score - acc.top)),
        lambda acc: 1 / acc.total,
    )


def chi_squared_tail(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-squared distribution with one degree of freedom."""
    erfc = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.sqrt(F.coalesce(statistic, F.lit(0.0)) / 2),
    )
    return F.when(statistic.isNotNull(), erfc.cast("double"))


def kolmogorov_tail(z: Column) -> Column:
    """Approximate the Kolmogorov distribution's upper-tail probability with 100 terms of its alternating series."""
    terms = F.transform(
        F.sequence(F.lit(1), F.lit(100)),
        lambda k: F.when(k % 2 == 1, 2.0).otherwise(-2.0) * F.exp(-2 * k * k * z * z),
    )
    tail = array_sum(terms)
    return F.when(z < 0.2, 1.0).when(tail < 1e-300, 0.0).otherwise(tail)
