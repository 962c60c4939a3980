"""DuckDB SQL queries for exact case table statistics."""

from docketry.queries.cases_sql import CASES_TYPED
from docketry.queries.common_sql import (
    LATEST_EXPORTS,
    MISSING_MARKERS,
    category,
    to_money,
    score,
    trim,
    to_fullwidth_brackets,
)
from docketry.queries.lists_sql import NORMALIZED_LIST_ROWS

_CLAIM_BUCKETS = """(VALUES
    (1, '0–1万', 0, 1e4), (2, '1–5万', 1e4, 5e4), (3, '5–10万', 5e4, 1e5), (4, '10–50万', 1e5, 5e5),
    (5, '50万+', 5e5, 'inf'::DOUBLE)
) bands (segment_no, segment, low, high)"""


def _ranked_counts_sql(column: str) -> str:
    return f"""
    SELECT {column}, count(*) AS n_cases, (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS rank_no
    FROM ({CASES_TYPED}) GROUP BY {column}
    """


def _win_rates_sql(column: str) -> str:
    return f"""
    SELECT {column}, count(*) AS n_cases, round_even(avg(win_score) * 10000, 0) / 10000 AS win_rate
    FROM ({CASES_TYPED}) WHERE win_score IS NOT NULL GROUP BY {column}
    """


CAUSE_TOP10 = f"SELECT * FROM ({_ranked_counts_sql('cause')}) WHERE rank_no <= 10"

PROVINCE_COUNTS = _ranked_counts_sql("province")

CLAIM_SEGMENTS = f"""
SELECT segment_no, segment, count(claim_amount) AS n_cases
FROM {_CLAIM_BUCKETS} LEFT JOIN ({CASES_TYPED}) ON claim_amount >= low AND claim_amount < high GROUP BY 1, 2
"""

OUTCOME_SHARE = f"""
SELECT {category("outcome")} AS outcome, count(*) AS n_cases,
    floor(1000 * count(*) / (SELECT count(*) FROM case_rows) + 0.5) / 10 AS share_pct
FROM case_rows GROUP BY 1
"""

WIN_RATE_BY_CAUSE = _win_rates_sql("cause")

WIN_RATE_BY_PROVINCE = _win_rates_sql("province")

SUPPORT_RATE_SUMMARY = f"""
SELECT unnest(['有效条数', '均值', '中位数', '最小', '最大']) AS metric,
    unnest([count(rate)::DOUBLE, avg(rate), median(rate), min(rate), max(rate)]) AS figure
FROM (SELECT support_rate AS rate FROM ({CASES_TYPED}))
"""

SUPPORT_RATE_HISTOGRAM = f"""
WITH rates AS (SELECT least(greatest(support_rate, 0), 2) AS rate FROM ({CASES_TYPED}) WHERE support_rate IS NOT NULL),
extent AS (
    SELECT least(count(*), 15) AS k, if(min(rate) = max(rate), 0.5, 0) AS margin,
        min(rate) - margin AS lo, max(rate) + margin AS hi
    FROM rates HAVING count(*) >= 2
),
bins AS (
    SELECT k, bin_no::INT AS bin_no, lo + (bin_no - 1) * ((hi - lo) / k) AS lower_edge,
        if(bin_no = k, hi, lo + bin_no * ((hi - lo) / k)) AS upper_edge
    FROM (SELECT *, unnest(range(1, k + 1)) AS bin_no FROM extent)
)
SELECT bin_no, lower_edge, upper_edge, count(rate) AS n_cases
FROM bins LEFT JOIN rates ON rate >= lower_edge AND (rate < upper_edge OR bin_no = k) GROUP BY ALL
"""

ANALYSIS_REPORT_JOB = f"""
SELECT 'cause_top10' AS report, cause AS label, n_cases, NULL::DOUBLE AS figure FROM ({CAUSE_TOP10})
UNION ALL SELECT 'province_counts', province, n_cases, NULL FROM ({PROVINCE_COUNTS})
UNION ALL SELECT 'claim_segments', segment, n_cases, NULL FROM ({CLAIM_SEGMENTS})
UNION ALL SELECT 'outcome_share', outcome, n_cases, share_pct FROM ({OUTCOME_SHARE})
UNION ALL SELECT 'win_rate_by_cause', cause, n_cases, win_rate FROM ({WIN_RATE_BY_CAUSE})
UNION ALL SELECT 'win_rate_by_province', province, n_cases, win_rate FROM ({WIN_RATE_BY_PROVINCE})
UNION ALL SELECT 'support_rate_summary', metric, NULL, figure FROM ({SUPPORT_RATE_SUMMARY})
UNION ALL SELECT 'support_rate_histogram', bin_no::VARCHAR, n_cases, lower_edge FROM ({SUPPORT_RATE_HISTOGRAM})
"""

CAUSE_PROVINCE_CUBE = f"""
SELECT ['pair', 'cause', 'province', 'total'][grouping(t.cause, t.province) + 1] AS grain,
    coalesce(t.cause, '') AS cause, coalesce(t.province, '') AS province,
    count(*) AS n_cases, count(win_score) AS n_scored, avg(win_score) AS win_rate
FROM ({CASES_TYPED}) t GROUP BY CUBE (t.cause, t.province)
"""

TOP_CAUSES_BY_PROVINCE = f"""
SELECT province, cause, (row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, cause))::INT AS rank_no,
    count(*) AS n_cases, count(*) / sum(count(*)) OVER (PARTITION BY province) AS share
FROM ({CASES_TYPED}) GROUP BY province, cause QUALIFY rank_no <= 10
"""

WIN_RATE_BY_FACTOR = f"""
WITH scored AS (SELECT *, {score()} AS win_score FROM case_rows WHERE win_score IS NOT NULL)
SELECT factor, {category(trim("cell"))} AS factor_value, count(*) AS n_cases, avg(win_score) AS win_rate,
    win_rate / nullif((SELECT avg(win_score) FROM scored), 0) AS lift
FROM scored UNPIVOT INCLUDE NULLS (cell FOR factor IN (defendant_absent, term_efficacy, plaintiff_agent, public_notice))
GROUP BY 1, 2
"""

RECOVERY_BY_SEGMENT = f"""
SELECT segment, count(claim) AS n_cases, coalesce(sum(claim), 0) AS claimed, coalesce(sum(award), 0) AS awarded,
    sum(award) / sum(claim) AS recovery
FROM {_CLAIM_BUCKETS} LEFT JOIN (
    SELECT {to_money("claim_amount")} AS claim, {to_money("judgment_amount")} AS award
    FROM {LATEST_EXPORTS} WHERE claim > 0 AND award > 0
) ON claim >= low AND claim < high
GROUP BY segment
"""

TRIAL_DAYS_BY_COURT = rf"""
SELECT court, count(*) AS n_cases, avg(days::INT) AS mean_days,
    quantile_cont(days::INT, 0.5) AS median_days, quantile_cont(days::INT, 0.9) AS p90_days
FROM (SELECT {trim("court")} AS court, {trim("trial_days")} AS days FROM {LATEST_EXPORTS})
WHERE court NOT IN {MISSING_MARKERS} AND regexp_full_match(days, '\d{{1,9}}') GROUP BY court
"""

COURT_WIN_COMPARISON = f"""
SELECT court, count(*) AS n_cases, avg(win_score) AS win_rate, avg(cause_rate) AS expected_rate
FROM (
    SELECT {category("court")} AS court, {score()} AS win_score,
        avg(win_score) OVER (PARTITION BY {category("cause")}) AS cause_rate
    FROM {LATEST_EXPORTS} WHERE win_score IS NOT NULL
)
GROUP BY court
"""

MONTHLY_WIN_TREND = f"""
WITH dates AS (
    SELECT {to_fullwidth_brackets("case_no")} AS number, min(try_cast(judge_date AS DATE)) AS judged
    FROM {NORMALIZED_LIST_ROWS} WHERE case_no <> '' AND year(try_cast(judge_date AS DATE)) > 0 GROUP BY 1
),
dated AS (
    SELECT date_trunc('month', judged)::DATE AS month_start, {score()} AS win_score
    FROM {LATEST_EXPORTS} JOIN dates ON number = {to_fullwidth_brackets(trim("case_no"))}
)
SELECT month_start, count(*) AS n_cases, count(win_score) AS n_scored, avg(win_score) AS win_rate,
    (SELECT avg(win_score) FROM dated WHERE date_diff('month', month_start, m.month_start) BETWEEN 0 AND 11)
        AS win_rate_12m
FROM dated m GROUP BY month_start
"""
