"""DuckDB SQL queries on recorded responses and the page landing directory."""

from docketry.queries.common_sql import DISTINCT_RESPONSES

LANDED_INVENTORY = """
SELECT source_file, octet_length(content) AS n_bytes, coalesce(n_bytes > 500, false) AS complete,
    source_file LIKE '%.html' AND source_file NOT LIKE '%/%' AS parsable
FROM raw_pages
"""

RESPONSE_QUALITY = f"""
SELECT response_id, (row_number() OVER (PARTITION BY list_id, url ORDER BY tried_at, response_id))::INT AS try_no,
    length(html)::INT AS n_chars,
    CASE WHEN html IS NULL THEN 'no_page' WHEN length(html) < 500 THEN 'too_short' ELSE 'good' END AS verdict
FROM {DISTINCT_RESPONSES}
"""

RETRY_BACKLOG = f"""
SELECT url, count(*) AS n_tries, count(DISTINCT list_id) AS n_lists, max(tried_at) AS last_tried_at,
    last(if(html IS NULL, coalesce(error, 'no_page'), 'too_short') ORDER BY tried_at, response_id) AS last_problem
FROM {DISTINCT_RESPONSES} GROUP BY url HAVING coalesce(max(length(html)), 0) < 500
"""

FETCH_PACE_AUDIT = f"""
WITH tries AS (
    SELECT response_id, tried_at,
        row_number() OVER (PARTITION BY list_id, url ORDER BY tried_at, response_id) AS try_no,
        regexp_extract(
            translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^https?://([^/?#]*)', 1
        ) AS host
    FROM {DISTINCT_RESPONSES}
), paced AS (
    SELECT *,
        epoch_us(tried_at) - lag(epoch_us(tried_at)) OVER (PARTITION BY host ORDER BY tried_at, response_id) AS gap,
        count(*) OVER (
            PARTITION BY host ORDER BY epoch_us(tried_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS in_minute
    FROM tries WHERE host <> ''
)
SELECT host, tried_at::DATE AS fetch_date, count(*) AS n_tries, count(*) FILTER (gap < 1500000) AS n_too_soon,
    count(*) FILTER (try_no > 3) AS n_over_limit, max(in_minute) AS peak_load,
    first(tried_at ORDER BY in_minute DESC, tried_at) AS peak_at
FROM paced GROUP BY ALL
"""
