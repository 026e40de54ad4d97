"""Latency percentiles and distinct client counts per service route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.stats import is_finite
from siftworks.sources.tables import read_table

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Relative error is at most 1 / PERCENTILE_ACCURACY for percentile ranks, and about 1% for distinct client counts.
PERCENTILE_ACCURACY = 2000
CALLER_SKETCH_BITS = 14


@job
def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency and the number of distinct clients for each route.

    Both estimates use mergeable sketches built per task, so high-traffic routes do not cause skew.
    """
    requests = (
        read_table(spark, data_dir, "api_requests")
        .filter(is_finite(F.col("duration_s")))
        .select("request_id", "http_method", "url_path", "client_id", "duration_s")
        .distinct()
    )
    approx_percentiles = F.percentile_approx(
        "duration_s", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return requests.groupBy("http_method", "url_path").agg(
        F.count("*").alias("n_requests"),
        F.max("duration_s").alias("max_seconds"),
        *[
            approx_percentiles[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        ],
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", CALLER_SKETCH_BITS)).alias(
            "n_clients"
        ),
    )
