"""DuckDB SQL queries on decision texts."""

from docketry.queries.common_sql import score, trim, to_fullwidth_brackets

CLAIM_KEYWORDS = "['诉讼请求', '诉请', '要求被告', '请求判令', '请求法院']"
_JUDGMENT_KEYWORDS = (
    "['判决如下', '判令', '支持原告', '支持.*诉讼请求', '驳回原告', '给付']"
)


def _extract_amounts(text: str, unit: str = "") -> str:
    matches = rf"regexp_extract_all({text}, '[0-9０-９，,]+\.?[0-9０-９]*[\t-\r\x85\pZ]*{unit}元')"
    digits = "regexp_replace(translate(m, '０１２３４５６７８９', '0123456789'), '[^0-9.]', '', 'g')"
    values = f"list_transform({matches}, lambda m: try_cast({digits} AS DOUBLE) * if(contains(m, '万'), 10000, 1))"
    return f"list_filter({values}, lambda v: v > 0)"


def amount_in_windows(keywords: str, unit: str = "") -> str:
    """Build a subquery for each decision's first ``amount`` in a keyword's text window, and the matched ``keyword``."""
    text_window = "if(contains(body, word), substr(body, strpos(body, word), if(word = '给付', 600, 1200)), '')"
    return f"""(
        SELECT doc_id, amount, if(amount IS NULL, NULL, word) AS keyword
        FROM (
            SELECT doc_id, word, {_extract_amounts(text_window, unit)}[1] AS amount
            FROM (SELECT doc_id, body, unnest({keywords}) AS word FROM decision_texts)
        )
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY amount IS NULL, list_position({keywords}, word)) = 1
    )"""


def _context_window(position: str, chars_before: int, chars_after: int) -> str:
    return (
        f"body[greatest({position} - {chars_before}, 1):{position} + {chars_after} - 1]"
    )


def _stance(passage: str) -> str:
    return f"""CASE WHEN regexp_matches({passage}, '无效|不予认定|不认可|没有效力') THEN 'denied'
        WHEN regexp_matches({passage}, '效力|有效|合法|真实性|认可|认定') THEN 'upheld' ELSE 'neutral' END"""


_AMOUNT_TEXT = (
    r"coalesce(regexp_replace(amount::VARCHAR, '\.0$', ''), '') AS amount_text"
)

SEARCH_FILTER = """
SELECT doc_id, court, cause, judge_date FROM decision_texts
WHERE contains(body, '岚契电子签') AND case_type = '民事案件' AND doc_type = '判决书'
    AND judge_date BETWEEN DATE '2000-01-01' AND DATE '2026-03-28'
"""

SEARCH_KEYWORD = """
SELECT doc_id, strpos(body, '岚契电子签')::INT AS first_at, (len(string_split(body, '岚契电子签')) - 1)::INT AS n_hits
FROM decision_texts WHERE contains(body, '岚契电子签')
"""

SEARCH_INDEX_JOB = """
SELECT keyword, doc_id, judge_date, strpos(body, keyword)::INT AS first_at,
    (len(string_split(body, keyword)) - 1)::INT AS n_hits
FROM (SELECT keyword FROM crawl_runs UNION SELECT place FROM place_names) JOIN decision_texts ON contains(body, keyword)
WHERE keyword <> '' AND judge_date BETWEEN DATE '2000-01-01' AND DATE '2026-03-28'
"""

SAVED_SEARCH_HITS = """
SELECT crawl_id, count(doc_id) AS n_hits, max(judge_date) AS last_judged
FROM crawl_runs c LEFT JOIN decision_texts d
    ON contains(body, coalesce(keyword, '岚契电子签')) AND (
        coalesce(simple_search, false)
        OR d.case_type = coalesce(c.case_type, '民事案件') AND d.doc_type = coalesce(c.doc_type, '判决书')
        AND judge_date BETWEEN coalesce(date_start, DATE '2000-01-01') AND coalesce(date_end, DATE '2026-03-28')
    )
GROUP BY crawl_id
"""

FIRST_AMOUNT = f"""
SELECT doc_id, amounts[1] AS first_amount, coalesce(len(amounts), 0)::INT AS n_amounts
FROM (SELECT doc_id, {_extract_amounts("body")} AS amounts FROM decision_texts)
"""

EXTRACT_CLAIM = f"""
SELECT doc_id, amount AS claim_amount, keyword, {_AMOUNT_TEXT} FROM {amount_in_windows(CLAIM_KEYWORDS)}
"""

EXTRACT_JUDGMENT = f"""
SELECT doc_id, amount AS judgment_amount, keyword, {_AMOUNT_TEXT} FROM {amount_in_windows(_JUDGMENT_KEYWORDS)}
"""

EXTRACT_SUPPORT_RATE = f"""
SELECT doc_id, coalesce(printf('%.2f', judgment_amount / claim_amount), '') AS rate_text,
    try_cast(rate_text AS DOUBLE) AS support_rate
FROM ({EXTRACT_CLAIM}) JOIN ({EXTRACT_JUDGMENT}) USING (doc_id)
"""

OUTCOME_LABEL = f"""
SELECT doc_id,
    CASE WHEN contains(body, '驳回原告') AND contains(body, '全部诉讼请求') THEN 1
        WHEN contains(body, '驳回诉讼请求')
            AND contains({_context_window("strpos(body, '驳回诉讼请求')", 20, 40)}, '全部') THEN 2
        WHEN regexp_matches(body, '全部支持|全额支持') THEN 3
        WHEN regexp_matches(body, '部分支持|部分予以支持|部分诉请') THEN 4
        WHEN contains(body, '驳回') AND contains(body, '诉讼请求') THEN 5
        ELSE 6 END AS rule_no,
    CASE rule_no WHEN 3 THEN '原告胜诉' WHEN 4 THEN '部分胜诉' WHEN 6 THEN '无法判断' ELSE '败诉' END AS outcome
FROM decision_texts
"""

_DATE = r"[：:][\t-\r\x85\pZ]*(\d{4}-\d{2}-\d{2})"

EXTRACT_TRIAL_DAYS = f"""
SELECT doc_id, if(least(year(filed), year(judged)) > 0, judged - filed, NULL)::INT AS trial_days
FROM (
    SELECT doc_id, try_cast(regexp_extract(body, '立案日期{_DATE}', 1) AS DATE) AS filed,
        try_cast(regexp_extract(body, '(?:裁判|判决)日期{_DATE}', 1) AS DATE) AS judged
    FROM decision_texts
)
"""

PROCEDURE_FLAGS = """
SELECT doc_id,
    CASE WHEN regexp_matches(body, '被告[^。;；]{0,50}(缺席|未到庭)|缺席判决') THEN '是'
        WHEN regexp_matches(body, '被告[^。;；]{0,50}到庭|未缺席') THEN '否' ELSE '无法判断' END AS defendant_absent,
    CASE WHEN regexp_matches(body, '原告.*律师') THEN '律师'
        WHEN contains(body, '公民代理') AND contains(body, '原告') THEN '公民代理'
        WHEN regexp_matches(body, '原告.*未到庭|无诉讼代理人') THEN '无' ELSE '无法判断' END AS plaintiff_agent,
    CASE WHEN contains(body, '公告送达') THEN '是' ELSE '否' END AS public_notice
FROM decision_texts
"""

TERM_VERDICT = f"""
SELECT doc_id,
    CASE WHEN contains(body, '岚契电子签') THEN {_context_window("strpos(body, '岚契电子签')", 30, 80)} END AS passage,
    if({_stance("passage")} = 'upheld', '是', '否') AS term_efficacy
FROM decision_texts
"""

_CASE_NUMBER = r"[（(]\p{Nd}{4}[）)][^。\n]{0,40}?号"

EXTRACT_CASE_NUMBER = f"""
SELECT doc_id, regexp_extract(coalesce(body, ''), '{_CASE_NUMBER}') AS case_no FROM decision_texts
"""

CLAIM_SNIPPET = """
SELECT doc_id, if(length(piece) > 200, piece[1:200] || '…', piece) AS raw_amount_snippet
FROM (SELECT doc_id, regexp_extract(coalesce(body, ''), '(?s)诉讼请求.*') AS piece FROM decision_texts)
"""

PROVINCE_LOOKUP = """
SELECT doc_id, coalesce(arg_min(province, priority), '') AS province
FROM decision_texts LEFT JOIN provinces ON contains(court, province) GROUP BY doc_id
"""

DECISION_FIELDS_JOB = f"""
SELECT doc_id, case_no, {trim("cause")} AS cause, claim_amount, judgment_amount, support_rate, outcome,
    {trim("court")} AS court, province, trial_days, defendant_absent, term_efficacy, plaintiff_agent, public_notice
FROM decision_texts
    JOIN ({EXTRACT_CASE_NUMBER}) USING (doc_id) JOIN ({PROVINCE_LOOKUP}) USING (doc_id)
    JOIN ({EXTRACT_CLAIM}) USING (doc_id) JOIN ({EXTRACT_JUDGMENT}) USING (doc_id)
    JOIN ({EXTRACT_SUPPORT_RATE}) USING (doc_id) JOIN ({OUTCOME_LABEL}) USING (doc_id)
    JOIN ({EXTRACT_TRIAL_DAYS}) USING (doc_id) JOIN ({PROCEDURE_FLAGS}) USING (doc_id)
    JOIN ({TERM_VERDICT}) USING (doc_id)
"""

TERM_CONCORDANCE = f"""
SELECT doc_id, mention_no::INT AS mention_no,
    (length(array_to_string(pieces[1:mention_no], '岚契电子签')) + 1)::INT AS start_at,
    {_context_window("start_at", 30, 80)} AS passage, {_stance("passage")} AS stance
FROM (
    SELECT doc_id, body, string_split(body, '岚契电子签') AS pieces, unnest(range(1, len(pieces))) AS mention_no
    FROM decision_texts
)
"""

TERM_EFFICACY_TREND = f"""
SELECT coalesce(year(judge_date), 0)::INT AS judge_year, if(province = '', '(空)', province) AS province,
    count(*) AS n_decisions, count(*) FILTER (contains(body, '岚契电子签')) AS n_mentions,
    count(*) FILTER (term_efficacy = '是') AS n_upheld, n_upheld / nullif(n_mentions, 0) AS upheld_share
FROM decision_texts JOIN ({PROVINCE_LOOKUP}) USING (doc_id) JOIN ({TERM_VERDICT}) USING (doc_id)
GROUP BY 1, 2
"""

TERM_OUTCOME_STUDY = f"""
SELECT coalesce(nullif({trim("cause")}, ''), '(空)') AS cause, term_efficacy, count(*) AS n_decisions,
    count({score()}) AS n_scored, avg({score()}) AS win_rate, median(support_rate) AS median_support_rate
FROM ({SEARCH_FILTER}) JOIN ({TERM_VERDICT}) USING (doc_id) JOIN ({OUTCOME_LABEL}) USING (doc_id)
    JOIN ({EXTRACT_SUPPORT_RATE}) USING (doc_id)
GROUP BY 1, 2
"""

APPEAL_RATES_BY_COURT = f"""
WITH rulings AS (
    SELECT doc_id, coalesce(nullif({trim("court")}, ''), '(空)') AS court, {score()} AS score, {to_fullwidth_brackets("case_no")} AS own,
        regexp_extract(regexp_extract({to_fullwidth_brackets("body")}, '(?s)不服.{{0,78}}'), '{_CASE_NUMBER}') AS appealed
    FROM decision_texts JOIN ({EXTRACT_CASE_NUMBER}) USING (doc_id) JOIN ({OUTCOME_LABEL}) USING (doc_id)
    QUALIFY own = '' OR doc_id = min(doc_id) OVER (PARTITION BY own)
),
appeals AS (
    SELECT min(earlier.doc_id) AS doc_id, appeal.score AS on_appeal
    FROM rulings appeal JOIN rulings earlier ON earlier.own = appeal.appealed AND earlier.doc_id <> appeal.doc_id
    WHERE earlier.own <> '' GROUP BY appeal.doc_id, appeal.score
)
SELECT court, count(DISTINCT rulings.doc_id) AS n_decisions, count(DISTINCT appeals.doc_id) AS n_appealed,
    count(DISTINCT appeals.doc_id) FILTER (score + on_appeal IS NOT NULL) AS n_compared,
    count(DISTINCT appeals.doc_id) FILTER (score <> on_appeal) AS n_changed,
    n_changed / nullif(n_compared, 0) AS changed_share
FROM rulings LEFT JOIN appeals ON rulings.doc_id = appeals.doc_id GROUP BY court
"""

DISPUTE_TABLE_JOB = rf"""
WITH RECURSIVE originals AS (
    SELECT min(doc_id) AS doc_id, count(*) - 1 AS n_reposts, arg_min_null(judge_date, doc_id) AS judge_date,
        list_transform(
            [body, if(contains(body, '不服'), substr(body, strpos(body, '不服'), 80), '')],
            lambda text: nullif(regexp_extract({to_fullwidth_brackets("text")}, '（\p{{Nd}}{{4}}）[^。\n]{{0,40}}?号'), '')
        ) AS numbers
    FROM decision_texts WHERE {trim("body")} <> '' GROUP BY body
), parents AS (
    SELECT child.doc_id, min(parent.doc_id) AS parent_id
    FROM originals child LEFT JOIN originals parent
        ON parent.numbers[1] = child.numbers[2] AND parent.doc_id <> child.doc_id
    GROUP BY ALL
), chains AS (
    SELECT doc_id, doc_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL SELECT parents.doc_id, root_id, depth + 1 FROM parents JOIN chains ON parent_id = chains.doc_id
), members AS (
    SELECT *, count(*) OVER dispute AS n_decisions, (sum(n_reposts) OVER dispute)::BIGINT AS all_reposts,
        row_number() OVER (dispute ORDER BY depth DESC, judge_date DESC NULLS LAST, doc_id DESC) AS from_end
    FROM chains JOIN originals USING (doc_id) JOIN ({DECISION_FIELDS_JOB}) USING (doc_id)
    WINDOW dispute AS (PARTITION BY root_id)
)
SELECT a.root_id, z.doc_id AS final_id, a.n_decisions, a.all_reposts AS n_reposts, a.cause, a.province, a.claim_amount,
    z.judgment_amount, a.outcome AS first_outcome, z.outcome AS final_outcome,
    nullif(a.outcome, '无法判断') <> nullif(z.outcome, '无法判断') AS outcome_changed,
    (z.judge_date - a.judge_date)::INT AS span_days
FROM members a JOIN members z ON a.doc_id = z.root_id AND z.from_end = 1
"""
