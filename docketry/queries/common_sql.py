"""DuckDB SQL fragments shared by the ``*_sql`` modules. They are independent of the Spark code they verify."""

FIELDS = (
    "case_no cause claim_amount judgment_amount support_rate outcome court province trial_days"
    " defendant_absent term_efficacy plaintiff_agent public_notice"
).split()
FIELD_LIST = ", ".join(FIELDS)

MISSING_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def trim(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace, mapping null to an empty string."""
    return rf"regexp_replace(coalesce({expr}, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def category(expr: str) -> str:
    """Convert a value to a group label, using a placeholder for missing values."""
    return f"CASE WHEN coalesce({expr}, '') IN {MISSING_MARKERS} THEN '(空)' ELSE {expr} END"


def clean_columns(*columns: str) -> str:
    """Build a select list that applies the export cleaning rules to the columns."""
    return ", ".join(
        f"CASE WHEN {name} IN ('NaN', 'None') OR {trim(name)} IN ('nan', 'NaT') THEN '' ELSE {trim(name)} END AS {name}"
        for name in columns
    )


def number(expr: str) -> str:
    """Cast a finite ASCII decimal string to a double; any other value becomes null."""
    digits = rf"regexp_extract({expr}, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1)"
    return f"CASE WHEN isfinite(try_cast({digits} AS DOUBLE)) THEN try_cast({digits} AS DOUBLE) END"


def to_money(expr: str) -> str:
    """Parse an amount like ``number``, ignoring commas."""
    return number(f"replace({expr}, ',', '')")


def to_fullwidth_brackets(case_no: str) -> str:
    """Replace ASCII parentheses in the case number with full-width ones."""
    return f"translate({case_no}, '()', '（）')"


def score(outcome: str = "outcome") -> str:
    """Map an outcome to its win score, or null if it is undetermined or unrecognized."""
    return f"(CASE {trim(outcome)} WHEN '原告胜诉' THEN 1 WHEN '部分胜诉' THEN 0.5 WHEN '败诉' THEN 0 END)::DOUBLE"


LATEST_EXPORTS = """(
    SELECT * FROM case_rows QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY exported_at DESC) = 1
)"""

LATEST_GOOD_PARSES = f"""(
    SELECT source_file, {clean_columns(*FIELDS, "doc_title")}, parsed_at
    FROM preview_rows WHERE coalesce(parse_error, '') = ''
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY parsed_at DESC) = 1
)"""

DISTINCT_RESPONSES = "(SELECT DISTINCT * FROM fetch_responses)"
