"""DuckDB SQL queries for manual review of the extraction rules."""

from docketry.queries.common_sql import LATEST_EXPORTS, category, to_money, number, trim
from docketry.queries.decisions_sql import (
    CLAIM_KEYWORDS,
    DECISION_FIELDS_JOB,
    OUTCOME_LABEL,
    amount_in_windows,
)

_LATEST_LABELS = """(
    SELECT doc_id, last(outcome ORDER BY reviewed_at, review_id) AS label
    FROM review_labels WHERE outcome IS NOT NULL GROUP BY doc_id
)"""

REVIEW_QUEUE = f"""
SELECT source_file, case_no, raw_amount_snippet, concat_ws(',',
    CASE WHEN parse_error <> '' THEN 'parse_error' END,
    CASE WHEN {number("support_rate")} > 1 THEN 'rate_above_one' END,
    CASE WHEN {trim("outcome")} = '败诉' AND {number("support_rate")} >= 0.5 THEN 'lost_but_awarded' END,
    CASE WHEN contains(raw_amount_snippet, '万元') THEN 'wan_unit' END,
    CASE WHEN contains(raw_amount_snippet, '元') AND {to_money("claim_amount")} IS NULL THEN 'claim_unread' END
) AS reasons
FROM preview_rows QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY parsed_at DESC) = 1 AND reasons <> ''
"""

REVIEW_SAMPLE = f"""
SELECT *, (row_number() OVER (stratum ORDER BY sha256(source_file)))::INT AS draw_no,
    count(*) OVER stratum / least(count(*) OVER stratum, 5) AS weight
FROM (SELECT source_file, {category("province")} AS province, {category("outcome")} AS outcome FROM {LATEST_EXPORTS})
WINDOW stratum AS (PARTITION BY province, outcome) QUALIFY draw_no <= 5
"""

RULE_REVIEW_CONFUSION = f"""
SELECT rule_no, label AS reviewed_outcome, outcome AS rule_outcome, count(*) AS n_decisions,
    count(*) / sum(count(*)) OVER (PARTITION BY rule_no) AS share
FROM ({OUTCOME_LABEL}) JOIN {_LATEST_LABELS} USING (doc_id) GROUP BY 1, 2, 3
"""

CLAIM_RULE_ACCURACY = f"""
SELECT coalesce(keyword, '(空)') AS keyword, count(*) AS n_decisions,
    count(*) FILTER (abs(amount - noted) < 0.005) AS n_right, count(*) FILTER (noted - amount >= 0.005) AS n_too_low,
    count(*) FILTER (amount - noted >= 0.005) AS n_too_high, n_right / n_decisions AS accuracy
FROM {amount_in_windows(CLAIM_KEYWORDS)} JOIN (
    SELECT doc_id, last(claim_amount ORDER BY reviewed_at, review_id) AS noted
    FROM review_labels WHERE claim_amount IS NOT NULL GROUP BY doc_id
) USING (doc_id)
GROUP BY 1
"""

CLAIM_UNIT_AUDIT = f"""
SELECT doc_id, plain.amount AS rule_amount, with_unit.amount AS unit_amount
FROM {amount_in_windows(CLAIM_KEYWORDS)} plain JOIN {amount_in_windows(CLAIM_KEYWORDS, "万?")} with_unit USING (doc_id)
WHERE unit_amount IS NOT NULL AND coalesce(abs(unit_amount - rule_amount) >= 0.005, true)
"""

RULE_PHRASE_CANDIDATES = rf"""
WITH held AS (
    SELECT DISTINCT doc_id, label, unnest(list_transform(range(1, length(body)), lambda i: body[i:i + 3])) AS phrase
    FROM decision_texts JOIN ({OUTCOME_LABEL}) USING (doc_id) JOIN {_LATEST_LABELS} USING (doc_id) WHERE rule_no = 6
)
SELECT phrase, label AS outcome, (sum(count(*)) OVER (PARTITION BY phrase))::BIGINT AS n_decisions, count(*) AS n_agree
FROM held WHERE regexp_full_match(phrase, '[\x{{4E00}}-\x{{9FFF}}]{{4}}') GROUP BY phrase, label
QUALIFY label IN ('原告胜诉', '部分胜诉', '败诉') AND n_agree >= 5 AND 5 * n_agree >= 4 * n_decisions
"""

_OUTCOMES = "['原告胜诉', '部分胜诉', '败诉', '无法判断']"


def _latest_valid_labels_sql(column: str, valid_condition: str) -> str:
    return f"""(
    SELECT doc_id, last({column} ORDER BY reviewed_at, review_id) AS label,
        last(review_id ORDER BY reviewed_at, review_id) AS taken, count(DISTINCT {column}) > 1 AS differs
    FROM review_labels WHERE {valid_condition} GROUP BY doc_id
    )"""


_VALID_OUTCOME_LABELS = _latest_valid_labels_sql("outcome", f"outcome IN {_OUTCOMES}")

REVIEW_MERGE_JOB = f"""
SELECT *, printf('%.2f', judgment_amount / claim_amount)::DOUBLE AS support_rate FROM (
    SELECT doc_id, coalesce(outcomes.label, outcome) AS outcome, coalesce(sums.label, claim_amount) AS claim_amount,
        judgment_amount, outcomes.taken AS outcome_review_id, sums.taken AS claim_review_id,
        coalesce(outcomes.differs OR sums.differs, false) AS disputed
    FROM ({DECISION_FIELDS_JOB}) LEFT JOIN {_VALID_OUTCOME_LABELS} outcomes USING (doc_id)
        LEFT JOIN {_latest_valid_labels_sql("claim_amount", "isfinite(claim_amount) AND claim_amount > 0")} sums USING (doc_id)
)
"""

REVIEW_AGREEMENT = """
WITH given AS (
    SELECT 'outcome' AS field_name, doc_id, outcome AS value FROM review_labels WHERE outcome IS NOT NULL
    UNION ALL SELECT 'claim_amount', doc_id, claim_amount::VARCHAR FROM review_labels WHERE isfinite(claim_amount)
),
compared AS (SELECT *, count(*) OVER (PARTITION BY field_name, doc_id) AS m FROM given QUALIFY m > 1),
pairs AS (
    SELECT field_name, a.doc_id, a.m, a.doc_id = b.doc_id AS within, a.value <> b.value AS differs
    FROM compared a JOIN compared b USING (field_name)
)
SELECT field_name, count(DISTINCT doc_id) AS n_decisions, sqrt(count(doc_id))::BIGINT AS n_reviews,
    n_decisions - count(DISTINCT doc_id) FILTER (within AND differs) AS n_unanimous,
    1 - sum((within AND differs)::INT / (m - 1)) * (n_reviews - 1) / nullif(count(*) FILTER (differs), 0) AS alpha
FROM (VALUES ('outcome'), ('claim_amount')) fields (field_name) LEFT JOIN pairs USING (field_name) GROUP BY field_name
"""

RULE_BIAS_ESTIMATE = f"""
WITH outcomes AS (SELECT unnest({_OUTCOMES}) AS outcome),
strata AS (
    SELECT outcomes.outcome, (ruled.outcome = outcomes.outcome)::INT AS by_rule, count(*) AS size, count(label) AS m,
        size / (SELECT count(*) FROM decision_texts) AS weight,
        coalesce(avg((label = outcomes.outcome)::INT), by_rule) AS p
    FROM outcomes, ({OUTCOME_LABEL}) ruled LEFT JOIN {_VALID_OUTCOME_LABELS} USING (doc_id)
    GROUP BY outcomes.outcome, ruled.outcome, rule_no
)
SELECT outcome, sum(weight * by_rule) AS rule_share, sum(weight * p) AS estimated_share,
    sqrt(sum(weight * weight * (1 - m / size) * p * (1 - p) / (m - 1)) FILTER (m > 1)) AS std_error
FROM outcomes LEFT JOIN strata USING (outcome) GROUP BY outcome
"""
