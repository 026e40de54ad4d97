"""DuckDB reference queries that compute the site jobs' expected output from the input tables."""

ALLOWLIST = """
SELECT url, action_id AS added_by, ts AS added_at
FROM site_actions added
WHERE action_type = 'add_domain' AND url IS NOT NULL AND NOT EXISTS (
    FROM site_actions later
    WHERE later.action_type = 'remove_domain' AND later.url = added.url
        AND (later.ts, later.action_id) > (added.ts, added.action_id)
)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ts, action_id) = 1
"""

VERIFIED_LINKS = f"""
WITH links AS (
    SELECT action_id,
        'https://' || regexp_extract(coalesce(url, ''), '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2) || '/' AS domain
    FROM site_actions WHERE action_type = 'check_link'
)
SELECT *, domain IN (SELECT url FROM ({ALLOWLIST})) AS trusted FROM links
"""

MODERATION_LISTS = """
SELECT action_id,
    CASE action_type WHEN 'report_url' THEN 'queue' WHEN 'blacklist_url' THEN 'blacklist' ELSE 'verified' END
        AS list_name,
    url, ts
FROM site_actions entry
WHERE url IS NOT NULL AND (
    action_type IN ('blacklist_url', 'add_news') OR action_type = 'report_url' AND NOT EXISTS (
        FROM site_actions later
        WHERE later.action_type IN ('dismiss_url', 'blacklist_url') AND later.url = entry.url
            AND (later.ts, later.action_id) > (entry.ts, entry.action_id)
    )
)
"""

CONTACT_FORMS = """
WITH forms AS (
    FROM site_actions WHERE action_type = 'submit_form' AND form_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY ts, action_id) = 1
), answers AS (
    FROM site_actions WHERE action_type = 'answer_form' AND message IS NOT NULL
)
SELECT f.form_id, f.person_name, f.email, f.subject, f.message, a.message AS answer, a.ts AS answered_at,
    a.message IS NULL AS pending
FROM forms f LEFT JOIN answers a ON a.form_id = f.form_id AND (a.ts, a.action_id) > (f.ts, f.action_id)
QUALIFY row_number() OVER (PARTITION BY f.form_id ORDER BY a.ts DESC, a.action_id DESC) = 1
"""
