"""DuckDB reference queries that compute the expected news job results from the input tables."""

CATEGORY_PAGES = """
WITH listed AS (
    SELECT *, unnest(if(lang IN ('en', 'it'), ['all', lang], ['all'])) AS lang_choice
    FROM news_articles
    WHERE category IS NOT NULL AND published_at::DATE BETWEEN DATE '2025-03-21' AND DATE '2025-03-28'
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY category, lang_choice ORDER BY published_at DESC, article_id) - 1 AS ahead
    FROM listed
)
SELECT lang_choice, article_id, category, (ahead // 12 + 1)::INT AS page_no, (ahead % 12 + 1)::INT AS slot,
    ahead // 12 < max(ahead // 12) OVER (PARTITION BY category, lang_choice) AS has_next,
    title, url, coalesce(nullif(image_url, ''), 'static/images/News.jpg') AS picture
FROM placed
"""

OUTLET_HEADLINES = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY outlet ORDER BY published_at DESC, article_id) - 1 AS ahead
    FROM news_articles WHERE outlet IS NOT NULL AND published_at IS NOT NULL
)
SELECT outlet, (ahead // 3 + 1)::INT AS page_no, (ahead % 3 + 1)::INT AS slot, article_id, published_at, title, url
FROM placed WHERE ahead < 9
"""
