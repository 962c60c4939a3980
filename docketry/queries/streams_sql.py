"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from docketry.queries.common_sql import (
    DISTINCT_RESPONSES,
    LATEST_EXPORTS,
    LATEST_GOOD_PARSES,
    category,
    score,
)
from docketry.queries.lists_sql import DEDUPLICATED_ROWS

STREAM_LIST_DEDUPE = f"SELECT * FROM {DEDUPLICATED_ROWS}"

STREAM_SEARCH_ALERTS = """
SELECT doc_id, keyword, strpos(body, keyword)::INT AS first_at, published_at
FROM decision_texts JOIN (SELECT DISTINCT coalesce(keyword, '岚契电子签') AS keyword FROM crawl_runs)
    ON keyword <> '' AND contains(body, keyword)
"""

STREAM_CASE_UPSERT = f"SELECT * FROM {LATEST_GOOD_PARSES}"

STREAM_WIN_RATES = f"""
SELECT {category("province")} AS province, count(*) AS n_cases, count({score()}) AS n_scored, avg({score()}) AS win_rate
FROM {LATEST_EXPORTS} GROUP BY 1
"""

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', tried_at) AS hour_start, count(*) AS n_tries, count(*) FILTER (length(html) >= 500) AS n_good,
    count(*) FILTER (length(html) < 500) AS n_short, count(*) FILTER (html IS NULL) AS n_no_page
FROM {DISTINCT_RESPONSES} GROUP BY 1
"""

STREAM_FAILURE_BURSTS = f"""
WITH failures AS (
    SELECT *, tried_at > lag(tried_at) OVER (PARTITION BY list_id ORDER BY tried_at) + INTERVAL 60 SECOND AS opens
    FROM {DISTINCT_RESPONSES} WHERE coalesce(length(html), 0) < 500
)
SELECT list_id, min(tried_at) AS first_at, max(tried_at) AS last_at, count(*) AS n_failures,
    count(DISTINCT url) AS n_urls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY list_id ORDER BY tried_at) AS burst FROM failures)
GROUP BY list_id, burst HAVING count(*) >= 3
"""
