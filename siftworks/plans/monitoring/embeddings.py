"""Detect drift between stored batches of embeddings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from siftworks.catalog import job
from siftworks.operators.drift import drift_decisions, vector_drift
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table


def report_drift(
    reference: DataFrame, scenarios: Mapping[str, DataFrame], output: Output
) -> DataFrame:
    """Test each named batch for drift against the reference batch, and write the results and drift decisions."""
    drift = output.parquet(vector_drift(reference, scenarios), "drift")
    output.report("decisions", drift_decisions(drift))
    return drift


@job
def embedding_batch_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reference_dir: str,
) -> DataFrame:
    """Test each dimension of the ``embeddings`` table for drift against the table in ``reference_dir``."""
    reference, current = (
        read_table(spark, directory, "embeddings")
        for directory in (reference_dir, data_dir)
    )
    return report_drift(
        reference,
        {"current": current},
        Output.new_run(spark, output_dir, "embedding-drift"),
    )
