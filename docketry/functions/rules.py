"""Rule-based field extraction from the text of civil decisions.

The rules are heuristics and do not impute values: unmatched fields stay null or undetermined. Phrases are matched
literally, without negation handling, so that results stay comparable with previously built case tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.amounts import amount_after_keyword
from docketry.functions.text import (
    contains_all,
    contains_any,
    first_matching_rule,
    follows_on_line,
    keyword_window,
    empty_to_null,
    snippet,
)
from docketry.schema import (
    LAWYER,
    LAY_AGENT,
    LOST,
    NO,
    NO_AGENT,
    PARTLY_WON,
    UNDETERMINED,
    WON,
    YES,
)

# Keywords that precede the claimed and awarded amounts, in priority order, mapped to their search window
# lengths. All are matched literally, including the one that looks like a regex.
CLAIM_WINDOWS = {
    "诉讼请求": 1200,
    "诉请": 1200,
    "要求被告": 1200,
    "请求判令": 1200,
    "请求法院": 1200,
}
JUDGMENT_WINDOWS = {
    "判决如下": 1200,
    "判令": 1200,
    "支持原告": 1200,
    "支持.*诉讼请求": 1200,
    "驳回原告": 1200,
    "给付": 600,
}

# Start keyword and maximum length of the evidence snippet.
SNIPPET_KEYWORD = "诉讼请求"
SNIPPET_LENGTH = 200

# Outcome for each rule in ``outcome_rule_no``, starting at rule 1.
RULE_OUTCOMES = (LOST, LOST, WON, PARTLY_WON, LOST, UNDETERMINED)

# Labelled dates used to compute the trial duration.
FILING_DATE_PATTERN = r"(?U)立案日期[：:]\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"
JUDGMENT_DATE_PATTERN = r"(?U)(?:裁判日期|判决日期)[：:]\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"

# Match a mention of the defendant followed, in the same clause, by an absence or appearance keyword.
DEFENDANT_ABSENT_PATTERN = "被告[^。;；]{0,50}(缺席|未到庭)"
DEFENDANT_PRESENT_PATTERN = "被告[^。;；]{0,50}到庭"

# Context window around a mention of the target term, and the keywords that indicate the court's stance in it.
PASSAGE_BEFORE, PASSAGE_LENGTH = 30, 80
UPHOLDING_WORDS = ("效力", "有效", "合法", "真实性", "认可", "认定")
DENYING_WORDS = ("无效", "不予认定", "不认可", "没有效力")

# Provinces in official order, which breaks ties when a court name contains more than one.
PROVINCES = (
    "北京",
    "天津",
    "河北",
    "山西",
    "内蒙古",
    "辽宁",
    "吉林",
    "黑龙江",
    "上海",
    "江苏",
    "浙江",
    "安徽",
    "福建",
    "江西",
    "山东",
    "河南",
    "湖北",
    "湖南",
    "广东",
    "广西",
    "海南",
    "重庆",
    "四川",
    "贵州",
    "云南",
    "西藏",
    "陕西",
    "甘肃",
    "青海",
    "宁夏",
    "新疆",
)


def claim_amount(body: Column) -> Column:
    """Return the claimed amount, or null."""
    return amount_after_keyword(body, CLAIM_WINDOWS)


def judgment_amount(body: Column) -> Column:
    """Return the awarded amount, or null."""
    return amount_after_keyword(body, JUDGMENT_WINDOWS)


def extract_claim_snippet(body: Column) -> Column:
    """Extract the start of the claim section for manual review of the claimed amount."""
    return snippet(body, SNIPPET_KEYWORD, SNIPPET_LENGTH)


def outcome_rule_no(body: Column) -> Column:
    """Return the number of the first matching outcome rule; the last number means no rule matched."""
    conditions = (
        contains_all(body, ("驳回原告", "全部诉讼请求")),
        keyword_window(body, "驳回诉讼请求", 40, before=20).contains("全部"),
        contains_any(body, ("全部支持", "全额支持")),
        contains_any(body, ("部分支持", "部分予以支持", "部分诉请")),
        contains_all(body, ("驳回", "诉讼请求")),
    )
    return first_matching_rule(
        [(condition, rule_no) for rule_no, condition in enumerate(conditions, start=1)],
        len(RULE_OUTCOMES),
    )


def outcome_of_rule(rule_no: Column) -> Column:
    """Map a rule number to its outcome."""
    return F.element_at(F.lit(list(RULE_OUTCOMES)), rule_no)


def outcome(body: Column) -> Column:
    """Classify the plaintiff's outcome as won, partly won, lost or undetermined."""
    return outcome_of_rule(outcome_rule_no(body))


def _extract_labelled_date(body: Column, pattern: str) -> Column:
    # Spark accepts year 0000, which is not a valid calendar year.
    return empty_to_null(
        F.regexp_replace(F.regexp_extract(body, pattern, 1), "^0000.*", "")
    ).try_cast("date")


def extract_judgment_date(body: Column) -> Column:
    """Return the judgment date, or null if it is missing or invalid."""
    return _extract_labelled_date(body, JUDGMENT_DATE_PATTERN)


def trial_days(body: Column) -> Column:
    """Return the days from filing to judgment, which may be negative; null if either date is missing or invalid."""
    return F.datediff(
        extract_judgment_date(body), _extract_labelled_date(body, FILING_DATE_PATTERN)
    )


def defendant_absent(body: Column) -> Column:
    """Flag whether the defendant failed to appear. Absence matches take precedence over presence matches."""
    # Substring checks short-circuit the more expensive regexes for most texts.
    is_absent = body.contains("缺席判决") | (
        contains_any(body, ("缺席", "未到庭")) & body.rlike(DEFENDANT_ABSENT_PATTERN)
    )
    is_present = body.contains("未缺席") | (
        body.contains("到庭") & body.rlike(DEFENDANT_PRESENT_PATTERN)
    )
    return first_matching_rule([(is_absent, YES), (is_present, NO)], UNDETERMINED)


def plaintiff_agent(body: Column) -> Column:
    """Classify the plaintiff's representation as lawyer, lay agent, none or undetermined."""
    rules = [
        (follows_on_line(body, "原告", "律师"), LAWYER),
        (contains_all(body, ("公民代理", "原告")), LAY_AGENT),
        (
            follows_on_line(body, "原告", "未到庭") | body.contains("无诉讼代理人"),
            NO_AGENT,
        ),
    ]
    return first_matching_rule(rules, UNDETERMINED)


def public_notice(body: Column) -> Column:
    """Flag whether the text mentions service by public notice."""
    return F.when(body.contains("公告送达"), YES).otherwise(NO)


def extract_term_passage(body: Column, term: str) -> Column:
    """Return the passage around the term's first occurrence, or null."""
    return keyword_window(body, term, PASSAGE_LENGTH, before=PASSAGE_BEFORE)


def stance(passage: Column) -> Column:
    """Classify the passage's stance on the term as ``denied``, ``upheld`` or ``neutral``."""
    rules = [
        (contains_any(passage, DENYING_WORDS), "denied"),
        (contains_any(passage, UPHOLDING_WORDS), "upheld"),
    ]
    return first_matching_rule(rules, "neutral")


def term_efficacy(passage: Column) -> Column:
    """Flag whether the passage upholds the term; a null passage yields ``NO``."""
    return F.when(stance(passage) == "upheld", YES).otherwise(NO)
