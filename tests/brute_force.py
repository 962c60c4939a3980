"""Naive row-by-row reference implementations for results that SQL cannot express, using standard library parsers."""

import csv
import hashlib
import io
import json
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from urllib.parse import unquote_plus
from xml.dom import minidom

import numpy as np

from docketry.queries import decisions_sql
from docketry.schema import FIELDS, LIST_JSON_KEYS, PREVIEW_COLUMNS, headers
from tests.support import run_sql

CASE_NUMBER = re.compile(r"[（(]\d{4}[）)][^。\n]{0,40}?号")


def select_columns(rows: list[dict], columns: str) -> list[dict]:
    return [{name: row[name] for name in columns.split()} for row in rows]


def group_rows(rows: list[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def validate_list_file(content: str | None) -> tuple[str, list]:
    """Return a list file's validation status and parsed elements."""
    if content is None:
        return "absent", []
    try:
        value = json.loads(content, parse_constant=int)
    except ValueError:
        return "malformed", []
    return ("ok", value) if isinstance(value, list) else ("not_array", [])


def resolve_link(link: str) -> str:
    """Resolve a relative link against the default search page URL, removing dot segments from its path."""
    scheme, host, path, suffix = re.fullmatch(
        r"(?s)([A-Za-z][\w+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)", link
    ).groups()
    if scheme or link.startswith("http"):
        return link
    if host is not None:
        return f"https:{link}"
    if not path.startswith("/"):
        path = "/site/docs/search/" + re.sub("/+", "/", path or "index.html")
    while dot_segment := re.search(r"/\.(?=/|$)|(/[^/]*)?/\.\.(?=/|$)", path):
        path = path[: dot_segment.start()] + (path[dot_segment.end() :] or "/")
    return f"https://decisions.example{path}{suffix}"


def _file_name(entry: dict) -> str:
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()[:24]

    index, url = entry["list_index"], entry["url"]
    query_params = (
        part.partition("=")
        for part in url.partition("#")[0].partition("?")[2].split("&")
    )
    stems = [
        "".join(
            "_" if char in '\t\r\n\\/:*?"<>|' else char
            for char in entry["case_no"].strip()[:180]
        ),
        *(
            "doc_" + hash_text(f"{index}:{unquote_plus(value)}")
            for name, _, value in query_params
            if name == "docId" and value
        ),
        f"item_{index:04}_{hash_text(url)}",
    ]
    return next(filter(None, stems)) + ".html"


def list_entries(lists: list[dict]) -> list[dict]:
    """Return all entries ordered by list ID and index, each with its list's columns, URL and file name."""
    entries = []
    for file in sorted(lists, key=lambda file: file["list_id"]):
        for index, element in enumerate(
            validate_list_file(file["content"])[1], start=1
        ):
            if isinstance(element, dict):
                fields = {
                    name: "" if element.get(key) is None else str(element[key])
                    for name, key in LIST_JSON_KEYS.items()
                }
                link = fields["link"].strip()
                entry = (
                    file
                    | fields
                    | {"list_index": index, "url": resolve_link(link) if link else None}
                )
                entries.append(
                    entry | {"source_file": _file_name(entry) if link else None}
                )
    return entries


def build_worklist(lists: list[dict], pages: list[dict]) -> list[dict]:
    landed_files = {
        page["source_file"] for page in pages if len(page["content"] or b"") > 500
    }
    return [
        entry
        | {
            "status": (
                "no_link"
                if not entry["url"]
                else "skipped" if entry["source_file"] in landed_files else "pending"
            )
        }
        for entry in list_entries(lists)
        if not 0 < (entry["max_items"] or 0) < entry["list_index"]
    ]


def build_fetch_queue(entries: list[dict]) -> list[dict]:
    return [
        {
            "source_file": source_file,
            "url": min(entry["url"] for entry in file_entries),
            "first_listed_at": min(entry["written_at"] for entry in file_entries),
            "n_entries": len(file_entries),
        }
        for source_file, file_entries in group_rows(
            group_rows(entries, "status")["pending"], "source_file"
        ).items()
    ]


def simulate_landing(
    lists: list[dict],
    pages: list[dict],
    responses: list[dict],
    across_lists: bool = False,
) -> tuple[list[dict], dict[str, bytes | None]]:
    """Replay the recorded responses and return each entry's outcome and the final page store."""
    page_store = {page["source_file"]: page["content"] for page in pages}
    sorted_responses = sorted(
        {
            (
                row["tried_at"],
                row["response_id"],
                row["list_id"],
                row["url"],
                row["html"] or "",
            )
            for row in responses
        }
    )
    outcomes = [
        entry | {"tries": 0, "response_id": None}
        for entry in build_worklist(lists, pages)
    ]
    for entry in (entry for entry in outcomes if entry["status"] == "pending"):
        attempts = [
            row
            for row in sorted_responses
            if row[3] == entry["url"] and (across_lists or row[2] == entry["list_id"])
        ][:3]
        successes = [row for row in attempts if len(row[4]) >= 500]
        if len(page_store.get(entry["source_file"]) or b"") > 500:
            entry.update(status="skipped")
        elif successes:
            entry.update(
                status="fetched",
                tries=attempts.index(successes[0]) + 1,
                response_id=successes[0][1],
            )
            page_store[entry["source_file"]] = successes[0][4].encode()
        else:
            entry.update(status="failed", tries=len(attempts))
    return outcomes, page_store


def parse_csv_records(files: list[dict]) -> list[dict]:
    rows = []
    for file in files:
        text = (file["content"] or "").removeprefix("\N{BYTE ORDER MARK}")
        for record in csv.DictReader(io.StringIO(text, newline=""), restval=""):
            rows.append(
                {"file_id": file["file_id"]}
                | {
                    name: record.get(key)
                    for name, key in headers(PREVIEW_COLUMNS).items()
                }
            )
    return rows


class _DocumentBuilder(HTMLParser):
    """Build a DOM, storing script and style content and declarations as comment nodes."""

    def __init__(self, html: str):
        super().__init__()
        self.document = minidom.Document()
        self.path = [self.document.createElement("#root")]
        self.text = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = self.path[-1].appendChild(self.document.createElement(tag))
        for name, value in attrs:
            element.setAttribute(name, value or "")
        self.text = None
        if tag not in ("br", "hr", "img", "meta", "link", "input"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tagName == tag
        ]
        self.path, self.text = self.path[: max(depths, default=None)], None

    def handle_comment(self, data):
        self.path[-1].appendChild(self.document.createComment(data))
        self.text = None

    handle_decl = handle_comment

    def handle_data(self, data):
        if self.path[-1].tagName in ("script", "style"):
            self.handle_comment(data)
        elif self.text is None:
            self.text = self.path[-1].appendChild(self.document.createTextNode(data))
        else:
            self.text.appendData(data)


def _collect_text(node) -> list[str]:
    if node.nodeType == node.TEXT_NODE:
        return [node.data.strip()] if node.data.strip() else []
    return [fragment for child in node.childNodes for fragment in _collect_text(child)]


def _single_child_text(node) -> str:
    if node.nodeType == node.TEXT_NODE:
        return node.data
    return _single_child_text(node.firstChild) if len(node.childNodes) == 1 else ""


def extract_page_parts(
    html: str, container_selectors: str = ".PDF_box #content body"
) -> dict:
    root = _DocumentBuilder(html).path[0]
    by_selector = defaultdict(list, document=[root])
    for element in root.getElementsByTagName("*"):
        selectors = [element.tagName, "#" + element.getAttribute("id")]
        for selector in selectors + [
            "." + token for token in element.getAttribute("class").split()
        ]:
            by_selector[selector].append(element)

    def get_first_text(elements: list, separator: str = "") -> str:
        return separator.join(_collect_text(elements[0])) if elements else ""

    container = next(
        selector
        for selector in (*container_selectors.split(), "document")
        if by_selector[selector]
    )
    main_text = get_first_text(by_selector[container], "\n")
    cause_cells = [
        cell
        for label in [
            td
            for td in by_selector["td"]
            if re.search(r"案\s*由", _single_child_text(td))
        ][:1]
        for cell in label.parentNode.childNodes[
            label.parentNode.childNodes.index(label) + 1 :
        ]
        if cell.nodeName == "td"
    ]
    headings = [
        h4
        for h4 in by_selector["h4"]
        if "clearfix" in h4.getAttribute("class")
        and "审理法院" in get_first_text(h4.getElementsByTagName("span"))
    ]
    links = [link for h4 in headings[:1] for link in h4.getElementsByTagName("a")]
    return {
        "container": container.lstrip(".#"),
        "main_text": main_text,
        "case_no": get_first_text(by_selector["#ahdiv"])
        or "".join(CASE_NUMBER.findall(main_text)[:1]),
        "cause": get_first_text(by_selector["#aydiv"]) or get_first_text(cause_cells),
        "court": get_first_text(links) if links else get_first_text(headings, " "),
        "doc_title": get_first_text(by_selector[".PDF_title"]),
    }


def html_files(pages: list[dict]) -> list[dict]:
    return [
        page
        for page in pages
        if page["source_file"].endswith(".html") and "/" not in page["source_file"]
    ]


def read_pages(pages: list[dict]) -> list[dict]:
    """Return the readable HTML files with their decoded HTML and extracted parts."""
    readable_pages = [page for page in html_files(pages) if page["content"] is not None]
    texts = [
        io.TextIOWrapper(io.BytesIO(page["content"]), "utf-8", "replace").read()
        for page in readable_pages
    ]
    return [
        page | {"html": html} | extract_page_parts(html)
        for page, html in zip(readable_pages, texts)
    ]


def preview(pages: list[dict], provinces: list[dict]) -> list[dict]:
    """Build the expected preview table by parsing HTML in Python and extracting fields with the plain-text SQL."""
    parsed_pages = [
        page | {"doc_id": doc_id, "body": page["main_text"]}
        for doc_id, page in enumerate(read_pages(pages))
    ]
    sql = f"SELECT * FROM ({decisions_sql.DECISION_FIELDS_JOB}) JOIN ({decisions_sql.CLAIM_SNIPPET}) USING (doc_id)"
    rows = []
    for fields in run_sql(sql, decision_texts=parsed_pages, provinces=provinces):
        if fields["support_rate"] is not None:
            fields["support_rate"] = f"{fields['support_rate']:.2f}"
        cells = {
            name: "" if value is None else str(value).removesuffix(".0")
            for name, value in fields.items()
            if name in FIELDS
        }
        rows.append(
            fields | cells | parsed_pages[fields["doc_id"]] | {"parse_error": None}
        )
    error_row = dict.fromkeys(PREVIEW_COLUMNS, "") | {
        "parse_error": "ValueError: the file is unreadable"
    }
    return rows + [
        error_row | page for page in html_files(pages) if page["content"] is None
    ]


def connected_components(edges: list[tuple]) -> dict[object, frozenset]:
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def walk_to_root(
    node: int, parents: dict[int, int | None]
) -> tuple[int | None, int | None]:
    path = [node]
    while parents[path[-1]] is not None:
        if parents[path[-1]] in path:
            return None, None
        path.append(parents[path[-1]])
    return path[-1], len(path) - 1


def page_rank(nodes: list, edges: set[tuple]) -> dict[object, float]:
    """Compute exact PageRank scores by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    out_degrees = Counter(source for source, _ in edges)
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    transition_matrix[
        :, [node_index[node] for node in nodes if node not in out_degrees]
    ] = 1 / len(nodes)
    for source, target in edges:
        transition_matrix[node_index[target], node_index[source]] = (
            1 / out_degrees[source]
        )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores.tolist()))
