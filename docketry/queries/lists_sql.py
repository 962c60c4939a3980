"""DuckDB SQL queries on scraped result lists."""

from docketry.queries.common_sql import trim, to_fullwidth_brackets

NORMALIZED_LIST_ROWS = rf"""(
    SELECT crawl_id, page_no, pos,
        coalesce(
            nullif(regexp_extract(array_to_string(cells || [title], ' '), '[（(]\p{{Nd}}{{4}}[）)][^\n]*?号'), ''),
            list_filter(cells, lambda c: contains(c, '号') AND regexp_matches(c, '\p{{Nd}}'))[1],
            ''
        ) AS case_no,
        coalesce(list_filter(cells, lambda c: contains(c, '法院') AND length(c) < 120)[1], '') AS court,
        coalesce(list_filter(dates, lambda d: d <> '')[1], '') AS judge_date,
        title AS list_title,
        CASE WHEN href LIKE '/%' THEN 'https://decisions.example' || href ELSE coalesce(href, '') END AS link,
        scraped_at
    FROM (
        SELECT DISTINCT crawl_id, page_no, pos, href, scraped_at, {trim("link_text")} AS title,
            list_transform(cells, lambda c: regexp_extract(c, '\p{{Nd}}{{4}}-\p{{Nd}}{{2}}-\p{{Nd}}{{2}}')) AS dates,
            list_transform(coalesce(cells, []), lambda c: {trim("c")}) AS cells
        FROM listing_rows
    )
)"""

_KEYED_ROWS = f"""(
    SELECT *, if(case_no <> '', case_no, {trim("if(link <> '', link, list_title)")}) AS dedupe_key
    FROM {NORMALIZED_LIST_ROWS}
)"""

DEDUPLICATED_ROWS = f"""(
    SELECT * EXCLUDE (scraped_at, dedupe_key) FROM {_KEYED_ROWS}
    QUALIFY row_number() OVER (
        PARTITION BY crawl_id, if(dedupe_key <> '', [dedupe_key], [case_no, court, judge_date, list_title, link])
        ORDER BY page_no, pos
    ) = 1
)"""

LIST_NORMALIZE = f"SELECT * EXCLUDE (scraped_at) FROM {NORMALIZED_LIST_ROWS}"

LIST_CONSOLIDATE_JOB = f"""
SELECT s.*, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, pos) AS list_index
FROM {DEDUPLICATED_ROWS} s LEFT JOIN crawl_runs USING (crawl_id)
WHERE page_no <= greatest(coalesce(max_pages, 1), 1)
"""

LIST_PREVIEW = f"""
SELECT crawl_id, list_index, case_no, court, judge_date,
    greatest(count(*) OVER (PARTITION BY crawl_id) - 50, 0) AS n_omitted
FROM ({LIST_CONSOLIDATE_JOB}) QUALIFY list_index <= 50
"""

MASTER_LIST = f"""
SELECT dedupe_key, case_no, court, judge_date, list_title, link, crawl_id AS first_crawl_id, scraped_at AS first_seen,
    max(scraped_at) OVER same AS last_seen, count(*) OVER same AS n_sightings,
    count(DISTINCT crawl_id) OVER same AS n_crawls
FROM {_KEYED_ROWS} WHERE dedupe_key <> ''
WINDOW same AS (PARTITION BY dedupe_key)
QUALIFY row_number() OVER (PARTITION BY dedupe_key ORDER BY scraped_at, crawl_id, page_no, pos) = 1
"""

CRAWL_YIELD = f"""
WITH scraped AS {_KEYED_ROWS}, master AS ({MASTER_LIST})
SELECT crawl_id,
    (SELECT count(*) FROM scraped WHERE crawl_id = c.crawl_id) AS n_rows,
    (SELECT count(DISTINCT nullif(dedupe_key, '')) FROM scraped WHERE crawl_id = c.crawl_id) AS n_keys,
    (SELECT count(*) FROM master WHERE first_crawl_id = c.crawl_id) AS n_new
FROM crawl_runs c
"""

LISTING_COVERAGE = f"""
WITH listed AS (
    SELECT {to_fullwidth_brackets("case_no")} AS number, coalesce(min(nullif(court, '')), '(空)') AS court
    FROM {NORMALIZED_LIST_ROWS} WHERE case_no <> '' GROUP BY 1
)
SELECT court, count(*) AS n_listed, count(stored.number) AS n_covered, n_covered / n_listed AS coverage
FROM listed LEFT JOIN (SELECT DISTINCT {to_fullwidth_brackets(trim("case_no"))} AS number FROM case_rows) stored USING (number)
GROUP BY court
"""
