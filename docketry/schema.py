"""Column names, labels and schemas for the dataset's tables."""

# Default search term: the e-signature product whose treatment by the courts is studied. Jobs can override it.
TARGET_TERM = "岚契电子签"

# The site that decisions are crawled from, and the search page used as the base URL for relative links.
SITE = "https://decisions.example"
SEARCH_PAGE = "https://decisions.example/site/docs/search/index.html"

# Labels used in the case table and its reports.
WON = "原告胜诉"
PARTLY_WON = "部分胜诉"
LOST = "败诉"
UNDETERMINED = "无法判断"
OUTCOMES = WON, PARTLY_WON, LOST, UNDETERMINED
YES, NO = "是", "否"
LAWYER = "律师"
LAY_AGENT = "公民代理"
NO_AGENT = "无"
BLANK_CATEGORY = "(空)"
PLACEHOLDER_CAUSE = "展开查看详情"

# The 13 fields of a case, in table order, with their headers in CSV and JSON files.
FIELD_HEADERS = {
    "case_no": "案号",
    "cause": "案由",
    "claim_amount": "诉请标的额",
    "judgment_amount": "判决标的额",
    "support_rate": "标的支持率",
    "outcome": "是否胜诉",
    "court": "受理法院",
    "province": "所在省份",
    "trial_days": "审理天数",
    "defendant_absent": "被告是否缺席",
    "term_efficacy": "是否明确论述{term}效力",
    "plaintiff_agent": "原告有无代理",
    "public_notice": "法院有无公告送达",
}

# Headers of the optional columns that follow the 13 case fields.
EXTRA_HEADERS = {
    "source_file": "source_file",
    "doc_title": "文书标题",
    "raw_amount_snippet": "raw_标的片段",
    "parse_error": "parse_error",
    "exported_at": "导出时间",
    "crawl_id": "crawl_id",
}

# The five fields of a list entry, with their JSON keys in list files.
LIST_JSON_KEYS = {
    "case_no": "案号",
    "court": "受理法院",
    "judge_date": "裁判日期",
    "list_title": "列表标题",
    "link": "链接",
}

FIELDS = tuple(FIELD_HEADERS)
LIST_FIELDS = tuple(LIST_JSON_KEYS)
PREVIEW_COLUMNS = (
    *FIELDS,
    "source_file",
    "doc_title",
    "raw_amount_snippet",
    "parse_error",
)


def headers(columns: tuple[str, ...], term: str = TARGET_TERM) -> dict[str, str]:
    """Map each column to its file header, substituting ``term`` into the header that includes it."""
    all_headers = FIELD_HEADERS | EXTRA_HEADERS
    return {column: all_headers[column].format(term=term) for column in columns}


def string_columns_ddl(*names: str) -> str:
    """Return a DDL schema fragment that declares the given columns as strings."""
    return ", ".join(f"{name} STRING" for name in names)


TABLE_SCHEMAS = {
    "crawl_runs": (
        "crawl_id BIGINT, started_at TIMESTAMP_NTZ, keyword STRING, simple_search BOOLEAN, case_type STRING,"
        " doc_type STRING, date_start DATE, date_end DATE, max_pages INT"
    ),
    "listing_rows": (
        "crawl_id BIGINT, page_no INT, pos INT, cells ARRAY<STRING>, link_text STRING, href STRING,"
        " scraped_at TIMESTAMP_NTZ"
    ),
    "list_files": "list_id BIGINT, written_at TIMESTAMP_NTZ, max_items INT, content STRING",
    "fetch_responses": (
        "response_id BIGINT, list_id BIGINT, url STRING, tried_at TIMESTAMP_NTZ, html STRING, error STRING"
    ),
    "raw_pages": "source_file STRING, content BINARY, landed_at TIMESTAMP_NTZ",
    "decision_texts": (
        "doc_id BIGINT, court STRING, cause STRING, case_type STRING, doc_type STRING, judge_date DATE,"
        " published_at TIMESTAMP_NTZ, body STRING"
    ),
    "review_labels": "review_id BIGINT, doc_id BIGINT, reviewed_at TIMESTAMP_NTZ, outcome STRING, claim_amount DOUBLE",
    "preview_files": "file_id BIGINT, content STRING",
    "preview_rows": f"{string_columns_ddl(*PREVIEW_COLUMNS)}, parsed_at TIMESTAMP_NTZ",
    "case_rows": f"{string_columns_ddl(*FIELDS, 'source_file', 'doc_title')}, exported_at TIMESTAMP_NTZ",
    "provinces": "priority BIGINT, province STRING",
    "place_names": "priority BIGINT, place STRING, province STRING",
}
