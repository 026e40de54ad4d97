"""Compute service dashboard metrics from the streaming jobs' output tables.

Each job takes the output directories of its upstream streams. If they are omitted, it first runs
those streams over the request log in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.operators.probability import probability_bin
from siftworks.plans.monitoring.latency import PERCENTILES
from siftworks.session import new_shared_path
from siftworks.streaming import feedback, metrics

_ROUTE_HOUR_KEYS = ("window_start", "http_method", "url_path")


def bucket_percentile(quantile: float) -> Column:
    """Estimate a latency percentile from ``buckets`` by linear interpolation, capped at the last bucket bound."""
    bounds = F.lit([0.0, *metrics.BUCKET_BOUNDS])
    counts = F.array_prepend("buckets", F.lit(0).cast("long"))
    rank = quantile * F.col("n_requests")
    lower_idx = F.size(F.filter("buckets", lambda count: count < rank))
    fraction = (rank - counts[lower_idx]) / (counts[lower_idx + 1] - counts[lower_idx])
    interpolated = bounds[lower_idx] + fraction * (
        bounds[lower_idx + 1] - bounds[lower_idx]
    )
    return F.when(lower_idx < len(metrics.BUCKET_BOUNDS), interpolated).otherwise(
        metrics.BUCKET_BOUNDS[-1]
    )


@job
def request_route_health(
    spark: SparkSession,
    data_dir: str,
    *,
    counts_dir: str | None = None,
    histograms_dir: str | None = None,
) -> DataFrame:
    """Compute traffic, peak request rate, error rates and latency for each route and hour with completed requests."""
    if not counts_dir:
        counts_dir = new_shared_path(spark, "request-counts")
        metrics.request_counter_stream(spark, data_dir, counts_dir)
    if not histograms_dir:
        histograms_dir = new_shared_path(spark, "request-latency")
        metrics.request_latency_histogram_stream(spark, data_dir, histograms_dir)

    def count_in_status_range(min_code: int, max_code: int) -> Column:
        return F.sum(
            F.when(
                F.col("status_code").between(min_code, max_code), F.col("n_requests")
            ).otherwise(0)
        )

    traffic = (
        metrics.REQUEST_COUNTS.read(spark, counts_dir)
        .groupBy(*_ROUTE_HOUR_KEYS)
        .agg(
            F.sum("n_requests").alias("n"),
            count_in_status_range(400, 499).alias("client"),
            count_in_status_range(500, 599).alias("server"),
        )
        .withColumn("window_start", metrics.window_start("window_start", "1 hour"))
        .groupBy(*_ROUTE_HOUR_KEYS)
        .agg(
            F.sum("n").alias("n_answered"),
            (F.max("n") / metrics.COUNT_SECONDS).alias("peak_per_second"),
            *[
                (F.sum(error_type) / F.sum("n")).alias(f"{error_type}_error_share")
                for error_type in ("client", "server")
            ],
        )
    )
    latency = metrics.LATENCY_HISTOGRAMS.read(spark, histograms_dir).select(
        *_ROUTE_HOUR_KEYS,
        (F.col("sum_seconds") / F.col("n_requests")).alias("mean_seconds"),
        *[
            bucket_percentile(quantile).alias(name)
            for name, quantile in PERCENTILES.items()
        ],
    )
    return traffic.join(latency, list(_ROUTE_HOUR_KEYS), "left")


@job
def feedback_agreement(
    spark: SparkSession, data_dir: str, *, feedback_dir: str | None = None
) -> DataFrame:
    """Compute how often users confirm a classification and accept its rewrite, by language and model confidence.

    ``bin_no`` identifies one of ten equal-width confidence bins, or is null if the entry has no valid
    score. Bins with low confirmation rates indicate where to set the confidence threshold.
    """
    if not feedback_dir:
        feedback_dir = new_shared_path(spark, "feedback")
        feedback.feedback_ingest_stream(spark, data_dir, feedback_dir)
    score = F.when(F.col("target.score").between(0.0, 1.0), F.col("target.score"))
    return (
        feedback.stored_entries(spark, feedback_dir)
        .groupBy("lang", probability_bin(score).alias("bin_no"))
        .agg(
            F.count("*").alias("n_entries"),
            F.avg(score).alias("mean_score"),
            F.avg(F.col("classification_correct").cast("int")).alias("confirmed_share"),
            F.avg(F.col("rewrite_correct").cast("int")).alias("accepted_share"),
        )
    )
