"""DuckDB SQL equivalents of the queries that build, maintain and validate the case table."""

from docketry.queries.common_sql import (
    FIELD_LIST,
    FIELDS,
    LATEST_EXPORTS,
    LATEST_GOOD_PARSES,
    MISSING_MARKERS,
    category,
    clean_columns,
    to_money,
    number,
    score,
    trim,
    to_fullwidth_brackets,
)
from docketry.queries.lists_sql import NORMALIZED_LIST_ROWS


def _unpivot_fields(table: str) -> str:
    return f"(SELECT * FROM {table} UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({FIELD_LIST})))"


PREVIEW_CLEAN = f"SELECT {clean_columns(*FIELDS, 'source_file', 'doc_title', 'raw_amount_snippet')} FROM preview_rows"

PREVIEW_WRITE_BACK = """
SELECT unnest(['csv', 'json']) AS file_format, coalesce(COLUMNS(* EXCLUDE (parsed_at)), '') FROM preview_rows
"""

CASES_TYPED = f"""
SELECT source_file, exported_at, {category("cause")} AS cause, {category("province")} AS province,
    {to_money("claim_amount")} AS claim_amount, {number("support_rate")} AS support_rate, {score()} AS win_score
FROM case_rows
"""

CASE_UPSERT_JOB = f"""
SELECT * EXCLUDE (incoming),
    CASE WHEN NOT incoming THEN 'kept' WHEN count(*) OVER (PARTITION BY source_file) = 1 THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM (
    SELECT * RENAME (exported_at AS as_of), false AS incoming FROM {LATEST_EXPORTS}
    UNION ALL BY NAME SELECT * RENAME (parsed_at AS as_of), true AS incoming FROM {LATEST_GOOD_PARSES}
)
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY as_of DESC, incoming) = 1
"""

CASE_LATEST = f"""
SELECT *, count(DISTINCT source_file) OVER (PARTITION BY case_key) AS n_files
FROM (
    SELECT if({trim("case_no")} IN {MISSING_MARKERS}, 'file:' || source_file, {to_fullwidth_brackets(trim("case_no"))}) AS case_key, *
    FROM case_rows
)
QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY exported_at DESC, source_file) = 1
"""

CASE_HISTORY = f"""
WITH exports AS (SELECT DISTINCT exported_at, coalesce(COLUMNS(* EXCLUDE (exported_at, doc_title)), '') FROM case_rows),
marked AS (
    SELECT *, [{FIELD_LIST}] IS DISTINCT FROM lag([{FIELD_LIST}]) OVER in_time AS opens
    FROM exports WINDOW in_time AS (PARTITION BY source_file ORDER BY exported_at)
),
versions AS (
    SELECT source_file, version_no, min(exported_at) AS valid_from, count(*) AS n_exports, {FIELD_LIST}
    FROM (
        SELECT *, (sum(opens::INT) OVER (PARTITION BY source_file ORDER BY exported_at))::INT AS version_no FROM marked
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY source_file ORDER BY version_no) AS valid_to FROM versions
"""

CASE_VALIDATION = rf"""
SELECT source_file, exported_at, field_name, cell
FROM (SELECT *, {trim("cell")} AS t FROM {_unpivot_fields("(SELECT DISTINCT * FROM case_rows)")})
WHERE t NOT IN {MISSING_MARKERS} AND NOT CASE
    WHEN field_name LIKE '%amount' THEN regexp_full_match(t, '\d+(\.\d+)?') AND try_cast(t AS DOUBLE) > 0
    WHEN field_name = 'support_rate' THEN regexp_full_match(t, '\d+\.\d\d')
    WHEN field_name = 'trial_days' THEN regexp_full_match(t, '-?\d+')
    WHEN field_name = 'province' THEN t IN (SELECT province FROM provinces)
    WHEN field_name = 'outcome' THEN t IN ('原告胜诉', '部分胜诉', '败诉', '无法判断')
    WHEN field_name = 'defendant_absent' THEN t IN ('是', '否', '无法判断')
    WHEN field_name IN ('term_efficacy', 'public_notice') THEN t IN ('是', '否')
    WHEN field_name = 'plaintiff_agent' THEN t IN ('律师', '公民代理', '无', '无法判断')
    ELSE true END
"""

REPARSE_DIFF = f"""
WITH pairs AS (
    SELECT field_name, stored.cell AS was, parsed.cell AS now
    FROM {_unpivot_fields(f"(SELECT source_file, {clean_columns(*FIELDS)} FROM {LATEST_EXPORTS})")} stored
    JOIN {_unpivot_fields(LATEST_GOOD_PARSES)} parsed USING (source_file, field_name)
)
SELECT field_name, count(*) FILTER (was = now) AS n_same, count(*) FILTER (was = '' AND now <> '') AS n_filled,
    count(*) FILTER (was <> '' AND now = '') AS n_emptied, count(was) - n_same - n_filled - n_emptied AS n_changed
FROM (SELECT unnest({FIELDS}) AS field_name) LEFT JOIN pairs USING (field_name)
GROUP BY field_name
"""

FIELD_COMPLETENESS = f"""
SELECT exported_at::DATE AS export_date, field_name, count(*) AS n_rows,
    count(*) FILTER ({trim("cell")} IN {MISSING_MARKERS}) AS n_missing,
    count(*) FILTER ({trim("cell")} = '无法判断') AS n_undetermined,
    (n_rows - n_missing - n_undetermined) / n_rows AS known_share
FROM {_unpivot_fields("case_rows")} GROUP BY 1, 2
"""

PROVINCE_REPAIR = f"""
SELECT court, arg_min(place, priority) AS place, arg_min(province, priority) AS province, n_rows
FROM (
    SELECT {trim("court")} AS court, count(*) AS n_rows FROM case_rows
    WHERE {trim("province")} IN {MISSING_MARKERS} AND {trim("court")} NOT IN {MISSING_MARKERS} GROUP BY 1
) LEFT JOIN place_names ON contains(court, place)
GROUP BY court, n_rows
"""

CASE_RELEASE_JOB = f"""
WITH cases AS (
    SELECT {category("cause")} AS cause, {category("province")} AS province,
        CASE WHEN claim >= 5e5 THEN '50万+' WHEN claim >= 1e5 THEN '10–50万' WHEN claim >= 5e4 THEN '5–10万'
            WHEN claim >= 1e4 THEN '1–5万' WHEN claim >= 0 THEN '0–1万' ELSE '(空)' END AS segment,
        if({trim("outcome")} IN ('原告胜诉', '部分胜诉', '败诉', '无法判断'), {trim("outcome")}, '(空)') AS outcome,
        if({trim("term_efficacy")} IN ('是', '否'), {trim("term_efficacy")}, '(空)') AS term_efficacy
    FROM (SELECT *, {to_money("claim_amount")} AS claim FROM ({CASE_LATEST}))
),
once AS (SELECT *, count(*) OVER (PARTITION BY cause, province, segment) >= 5 AS at_0 FROM cases),
twice AS (SELECT *, at_0 OR count(*) OVER (PARTITION BY cause, segment, at_0) >= 5 AS at_1 FROM once)
SELECT if(at_1, cause, NULL) AS cause, if(at_0, province, NULL) AS province, segment, outcome, term_efficacy,
    2 - at_0::INT - at_1::INT AS level
FROM twice QUALIFY at_1 OR count(*) OVER (PARTITION BY segment, at_1) >= 5
"""


def _trim_to_null(expr: str) -> str:
    return f"CASE WHEN {trim(expr)} NOT IN {MISSING_MARKERS} AND {trim(expr)} NOT IN ('NaT', '展开查看详情') THEN {trim(expr)} END"


def _latest_value_with_source(name: str) -> str:
    return f"""arg_min({name}, age) AS {name},
        CASE min(age) FILTER ({name} NOT NULL) = 1 WHEN true THEN 'own' WHEN false THEN 'export' END AS {name}_source"""


CASE_BACKFILL_JOB = f"""
WITH cells AS (
    SELECT if({trim("case_no")} IN {MISSING_MARKERS}, 'file:' || source_file, {to_fullwidth_brackets(trim("case_no"))}) AS case_key, doc_title,
        {_trim_to_null("cause")} AS cause, {_trim_to_null("court")} AS court, {_trim_to_null("province")} AS province,
        row_number() OVER (PARTITION BY case_key ORDER BY exported_at DESC, source_file) AS age
    FROM case_rows
), exported AS (
    SELECT case_key, arg_min_null(doc_title, age) AS doc_title,
        {_latest_value_with_source("cause")}, {_latest_value_with_source("court")}, {_latest_value_with_source("province")}
    FROM cells GROUP BY case_key
), listed AS (
    SELECT {to_fullwidth_brackets("case_no")} AS case_key, court AS listed_court FROM {NORMALIZED_LIST_ROWS} WHERE court LIKE '%法院'
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY count(*) DESC, listed_court) = 1
), found AS (
    SELECT *,
        (
            SELECT first(name ORDER BY length(name) DESC, name) FROM (SELECT DISTINCT cause AS name FROM cells)
            WHERE contains(doc_title, name)
        ) AS title_cause,
        coalesce(
            (SELECT arg_min(p.province, priority) FROM provinces p WHERE contains(any_court, p.province)),
            (SELECT arg_min(p.province, priority) FROM place_names p WHERE contains(any_court, place))
        ) AS court_province
    FROM (SELECT *, coalesce(court, listed_court) AS any_court FROM exported LEFT JOIN listed USING (case_key))
)
SELECT case_key,
    coalesce(cause, title_cause) AS cause,
    coalesce(cause_source, if(title_cause NOT NULL, 'title', NULL)) AS cause_source,
    any_court AS court, coalesce(court_source, if(any_court NOT NULL, 'list', NULL)) AS court_source,
    coalesce(province, court_province) AS province,
    coalesce(province_source, if(court_province NOT NULL, 'court', NULL)) AS province_source
FROM found
"""

CASE_NUMBER_PARTS = rf"""
SELECT case_key, parts.year::INT AS filing_year, parts.code AS court_code, parts.mark AS procedure_mark,
    parts.serial::BIGINT AS serial_no, parts.suffix AS suffix
FROM (
    SELECT case_key,
        regexp_replace(translate(case_key, '０１２３４５６７８９', '0123456789'), '[\t-\r\x85\pZ]', '', 'g') AS number,
        regexp_extract(
            number, '^（(\d{{4}})）((?:最高法|[一-鿿])\d*)([一-鿿]+)(\d{{1,18}})号((?:之[一-鿿]+)?)$',
            ['year', 'code', 'mark', 'serial', 'suffix']
        ) AS cut,
        CASE WHEN cut['year'] <> '' AND (number[7:9] = '最高法') = (cut['code'] LIKE '最高法%') THEN cut END AS parts
    FROM ({CASE_LATEST})
)
"""
