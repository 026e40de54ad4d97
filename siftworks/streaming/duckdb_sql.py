"""DuckDB reference queries that compute the final output of the metric streams from the request log."""

_DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM api_requests)"
_BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1,
    2.5,
    5,
    7.5,
    10,
)


def _bucket_counts_sql(duration_column: str) -> str:
    return (
        "["
        + ", ".join(
            f"count(*) FILTER ({duration_column} <= {bound}::DOUBLE)"
            for bound in _BUCKET_BOUNDS
        )
        + "]"
    )


REQUEST_COUNTS = f"""
SELECT time_bucket(INTERVAL 5 SECONDS, ts) AS window_start, http_method, url_path, status_code, count(*) AS n_requests
FROM {_DISTINCT_REQUESTS} WHERE status_code IS NOT NULL GROUP BY ALL
"""

LATENCY_HISTOGRAMS = f"""
SELECT date_trunc('hour', ts) AS window_start, http_method, url_path, count(*) AS n_requests,
    sum(duration_s) AS sum_seconds, {_bucket_counts_sql("duration_s")} AS buckets
FROM {_DISTINCT_REQUESTS} WHERE isfinite(duration_s) GROUP BY ALL
"""

PREDICTION_TOTALS = f"""
WITH batches AS (
    SELECT url_path[10:] AS model_name, inference_s, json_array_length(try_cast(body AS JSON), '$.texts') AS n_texts
    FROM {_DISTINCT_REQUESTS} WHERE status_code = 200 AND starts_with(url_path, '/predict/') AND isfinite(inference_s)
)
SELECT model_name, count(*) AS n_batches, sum(n_texts)::BIGINT AS n_predictions, sum(inference_s) AS sum_seconds,
    {_bucket_counts_sql("inference_s")} AS buckets
FROM batches WHERE n_texts > 0 GROUP BY model_name
"""
