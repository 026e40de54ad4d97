"""SQL fragments shared by the ``duckdb_sql`` modules, which define DuckDB reference queries for the jobs.

The queries share no code or constants with the jobs, so tests can compare two independent implementations.
"""

SPACE = r"\t-\r\x{85}\pZ"
WORD = r"[\pL\pN_]+"


def trim_sql(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def words(text: str) -> str:
    """Build SQL that tokenizes text into a list of lowercase words."""
    return f"regexp_extract_all(lower({text}), '{WORD}')"


def hash_fraction_sql(text: str) -> str:
    """Build SQL that maps text to a number in [0, 1] using the first 32 bits of its MD5."""
    return f"('0x' || left(md5({text}), 8))::BIGINT / 4294967295"


def drift_tests_sql(samples_sql: str) -> str:
    """Build SQL for Kolmogorov-Smirnov tests on rows of ``scenario``, ``dimension``, ``value`` and ``is_reference``."""
    return f"""
    WITH steps AS (
        SELECT scenario, dimension,
            count(*) FILTER (is_reference) OVER whole AS n_reference,
            count(*) FILTER (NOT is_reference) OVER whole AS n_current,
            count(*) FILTER (is_reference) OVER so_far AS reference_below,
            count(*) FILTER (NOT is_reference) OVER so_far AS current_below
        FROM ({samples_sql})
        WINDOW whole AS (PARTITION BY scenario, dimension), so_far AS (whole ORDER BY value)
    ), distances AS (
        SELECT scenario, dimension, n_reference, n_current,
            max(abs(reference_below / n_reference - current_below / n_current)) AS ks,
            ks * sqrt(n_reference * n_current / (n_reference + n_current)) AS z
        FROM steps WHERE n_reference > 0 AND n_current > 0
        GROUP BY scenario, dimension, n_reference, n_current
    ), series AS (
        SELECT *, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 101)]) AS tail,
            CASE WHEN z < 0.2 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value
        FROM distances
    )
    SELECT * EXCLUDE (z, tail), min(p_value) OVER own < 0.05 / count(*) OVER own AS is_drift
    FROM series WINDOW own AS (PARTITION BY scenario)
    """
