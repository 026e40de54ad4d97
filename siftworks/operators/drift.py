"""Statistical tests for distribution drift between a reference batch and a current batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftworks.functions.stats import kolmogorov_tail
from siftworks.operators.frames import fetch, union_all
from siftworks.operators.ordered import with_running_sums

SIGNIFICANCE = 0.05
MIN_PROPORTION = 1e-4


def ks_distance(samples_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance ``ks``, or null if either batch is empty.

    ``samples_df`` must have a ``value`` column and a boolean ``is_reference`` column.
    """
    counts_df = samples_df.groupBy(*keys, "value").agg(
        F.count_if("is_reference").alias("n_reference"),
        F.count_if(~F.col("is_reference")).alias("n_current"),
    )
    sums = {"reference": F.col("n_reference"), "current": F.col("n_current")}
    cdf_diff = F.try_divide("reference", "reference_total") - F.try_divide(
        "current", "current_total"
    )
    return (
        with_running_sums(counts_df, keys, ["value"], sums, totals=True)
        .groupBy(*keys)
        .agg(
            F.sum("n_reference").alias("n_reference"),
            F.sum("n_current").alias("n_current"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )


def psi_term(reference_proportion: Column, current_proportion: Column) -> Column:
    """Return one class's contribution to the population stability index (PSI)."""
    p = F.greatest(reference_proportion, F.lit(MIN_PROPORTION))
    q = F.greatest(current_proportion, F.lit(MIN_PROPORTION))
    return (q - p) * F.log(q / p)


def vector_drift(
    reference_df: DataFrame,
    scenarios: Mapping[str, DataFrame],
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run a KS test on every dimension of the ``embedding`` column for each named current batch.

    A scenario is flagged as drift if its smallest p-value is significant after Bonferroni correction
    for the number of dimensions. Null vectors and null or NaN components are ignored.
    """

    def explode_embeddings(
        batch_df: DataFrame, scenario_names: list[str], is_reference: bool
    ) -> DataFrame:
        exploded_df = batch_df.select(
            F.posexplode(F.col("embedding").cast("array<double>"))
        )
        return exploded_df.filter(F.col("col").isNotNull() & ~F.isnan("col")).select(
            F.explode(F.lit(scenario_names)).alias("scenario"),
            F.col("pos").alias("dimension"),
            F.col("col").alias("value"),
            F.lit(is_reference).alias("is_reference"),
        )

    samples_df = union_all(
        [explode_embeddings(reference_df, list(scenarios), True)]
        + [
            explode_embeddings(batch_df, [name], False)
            for name, batch_df in scenarios.items()
        ]
    )
    n = F.col("n_reference").cast("double")
    m = F.col("n_current").cast("double")
    window = Window.partitionBy("scenario")
    return (
        ks_distance(samples_df, ["scenario", "dimension"])
        .filter(F.col("ks").isNotNull())
        .withColumn("p_value", kolmogorov_tail(F.col("ks") * F.sqrt(n * m / (n + m))))
        .withColumn(
            "is_drift",
            F.min("p_value").over(window) < significance / F.count("*").over(window),
        )
    )


def drift_decisions(drift_df: DataFrame) -> dict[str, Any]:
    """Collect the drift flag and smallest p-value per scenario from the output of :func:`vector_drift`."""
    decisions_df = drift_df.groupBy("scenario").agg(
        F.bool_or("is_drift").alias("is_drift"),
        F.min("p_value").alias("smallest_p_value"),
    )
    return {
        row.pop("scenario"): row
        for row in fetch(decisions_df.orderBy("scenario"), "scenarios")
    }
