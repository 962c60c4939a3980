"""Extract text and metadata from HTML pages.

Matching end tags to start tags needs a stack, which column expressions lack, so this step runs in Python workers over
Arrow batches, with a single pass per page. Upstream decoding and all downstream field rules use native expressions.
"""

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from docketry.functions.text import WHITE_SPACE
from docketry.session import limit_arrow_batch_size

# Selectors (".class", "#id" or tag name) for a decision's fields in the site's layouts. Containers are tried in order.
CONTAINERS = (".PDF_box", "#content", "body")
CASE_NUMBER, CAUSE, TITLE = "#ahdiv", "#aydiv", ".PDF_title"
CAUSE_LABEL = re.compile(r"案\s*由")
COURT_HEADING_CLASS = "clearfix"
COURT_LABEL = "审理法院"

WHOLE_DOCUMENT = "document"
PAGE_COLUMNS = (
    "container",
    "main_text",
    "marked_case_no",
    "cause",
    "court",
    "doc_title",
    "parse_error",
)

# Pages and their text take several times more memory as Python objects, so batches are read in slices of this size.
_SLICE_BYTES = 256 << 10

# Placeholder tag for markup with no visible text: comments, declarations, scripts and styles.
_NO_TAG = "!"
_VOID_TAGS = frozenset(
    [
        _NO_TAG,
        *"area base br col embed hr img input link meta param source track wbr".split(),
    ]
)

# Matches what follows a tag name, up to ``>`` or ``/>``. A slash that ends an unquoted value belongs to the value.
_TAG_REST = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_MARKUP = re.compile(
    rf"""<(?: (?P<hidden>script|style)(?=[\s/>]){_TAG_REST}(?!/>).*?(?:</(?P=hidden)\s*>|\Z)
            | (?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})(?P<self_closing>/)?>?
            | !--.*?(?:-->|\Z)
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")


def decode_entities(text: str) -> str:
    """Decode HTML character references, replacing those outside the Unicode range with U+FFFD."""
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits, so truncate to eight, which is already out of range.
    return unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


class _Page:
    """A parsed page as parallel lists with one entry per tag. An element is its start tag's index; 0 is the document.

    ``texts[i]`` follows tag ``i`` and belongs to the element ``owners[i]``. Element ``i`` ends at tag ``ends[i]``.
    """

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self.texts = tokens[::5]
        self.attributes = [None, *tokens[3::5]]
        self.tags = tags = [
            WHOLE_DOCUMENT,
            *(tag.lower() if tag else _NO_TAG for tag in tokens[2::5]),
        ]
        self.owners, self.ends = owners, ends = [0] * len(tags), [len(tags)] * len(tags)
        current, open_counts = 0, defaultdict(int)
        for index, (tag, self_closing) in enumerate(
            zip(tags[1:], tokens[4::5]), start=1
        ):
            if tag[0] == "/":
                # Close the nearest open element with this name and its descendants. Unmatched end tags are ignored.
                name, closed_tag = tag[1:], None
                while closed_tag != name and open_counts[name]:
                    closed_tag, ends[current], current = (
                        tags[current],
                        index,
                        owners[current - 1],
                    )
                    open_counts[closed_tag] -= 1
            elif self_closing or tag in _VOID_TAGS:
                ends[index] = index
            else:
                open_counts[tag] += 1
                current = index
            owners[index] = current

    def attribute(self, element: int, name: str) -> str:
        pairs = (
            _ATTRIBUTE.findall(self.attributes[element])
            if self.tags[element][0] != "/"
            else ()
        )
        return next(
            ("".join(value) for key, *value in pairs if key.lower() == name), ""
        )

    def select(self, selector: str) -> int | None:
        prefix, name = selector[0], selector[1:]
        if prefix not in ".#":
            return self.first_inside(0, selector.lower())
        for element, raw_attributes in enumerate(self.attributes):
            if raw_attributes and name in raw_attributes:
                names = (
                    self.attribute(element, "class").split()
                    if prefix == "."
                    else [self.attribute(element, "id")]
                )
                if name in names:
                    return element
        return None

    def first_inside(self, element: int, tag: str) -> int | None:
        try:
            return self.tags.index(tag, element + 1, self.ends[element])
        except ValueError:
            return None

    def text(self, element: int | None, separator: str = "") -> str:
        pieces = () if element is None else self.texts[element : self.ends[element]]
        return separator.join(
            filter(
                None,
                [
                    decode_entities(piece).strip(WHITE_SPACE)
                    for piece in pieces
                    if piece
                ],
            )
        )


def _extract_table_cause(page: _Page) -> str:
    """Extract the cause from older layouts, where it is in the table cell after the one containing only its label."""
    labels = [
        owner
        for owner, text in zip(page.owners, page.texts)
        if CAUSE_LABEL.search(decode_entities(text))
    ]
    child_counts = Counter(
        owner for owner, text in zip(page.owners, page.texts) if text
    )
    child_counts.update(
        owner for owner, tag in zip(page.owners, page.tags[1:]) if tag[0] != "/"
    )
    for element in labels:
        label_cell = None
        while element and child_counts[element] == 1:
            label_cell = element if page.tags[element] == "td" else label_cell
            element = page.owners[element - 1]
        if label_cell:
            row, candidates = page.owners[label_cell - 1], range(
                label_cell + 1, len(page.tags)
            )
            return page.text(
                next(
                    (
                        i
                        for i in candidates
                        if page.tags[i] == "td" and page.owners[i - 1] == row
                    ),
                    None,
                )
            )
    return ""


def _extract_court(page: _Page) -> str:
    """Find the heading whose first span has the court label; return its link text, or its full text if unlinked."""
    headings = []
    for index, tag in enumerate(page.tags):
        if tag == "h4" and COURT_HEADING_CLASS in page.attribute(index, "class"):
            headings.append(index)
        elif tag == "span" and headings:
            heading, headings = (
                next(
                    (
                        candidate
                        for candidate in headings
                        if page.ends[candidate] > index
                    ),
                    None,
                ),
                [],
            )
            if heading and COURT_LABEL in page.text(index):
                link = page.first_inside(heading, "a")
                return page.text(link) if link else page.text(heading, " ")
    return ""


def _parse_page(html: str | None, containers: Sequence[str]) -> tuple:
    """Return the values for ``PAGE_COLUMNS``. On failure, set only ``parse_error`` so a bad page never fails the job."""
    try:
        if html is None:
            raise ValueError("the file is unreadable")
        page = _Page(html)
        candidates = (
            (selector.lstrip(".#"), page.select(selector)) for selector in containers
        )
        container, element = next(
            (candidate for candidate in candidates if candidate[1]), (WHOLE_DOCUMENT, 0)
        )
        case_no, cause, title = (
            page.text(page.select(selector)) for selector in (CASE_NUMBER, CAUSE, TITLE)
        )
        return (
            container,
            page.text(element, "\n"),
            case_no,
            cause or _extract_table_cause(page),
            _extract_court(page),
            title,
            None,
        )
    except Exception as error:
        return (None,) * (len(PAGE_COLUMNS) - 1) + (f"{type(error).__name__}: {error}",)


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices in row order. A slice ends with the page that reaches the size limit; no page is split."""
    for batch in batches:
        start = n_bytes = 0
        for end, size in enumerate(
            pc.binary_length(batch["html"]).to_pylist(), start=1
        ):
            n_bytes += size or 0
            if n_bytes >= _SLICE_BYTES or end == len(batch):
                yield batch[start:end]
                start, n_bytes = end, 0


def parse_markup(pages: DataFrame, containers: Sequence[str] = CONTAINERS) -> DataFrame:
    """Replace the ``html`` column with ``PAGE_COLUMNS``. ``main_text`` comes from the first matching container.

    Workers hold each input batch in memory, so this lowers the session's Arrow batch size unless it is set explicitly.
    """
    limit_arrow_batch_size(pages.sparkSession)
    base_schema = pages.drop("html").schema
    base_cols = base_schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_slices(batches):
            parsed_columns = zip(
                *(_parse_page(html, containers) for html in batch["html"].to_pylist())
            )
            arrays = [batch[name] for name in base_cols] + [
                pa.array(values, pa.string()) for values in parsed_columns
            ]
            yield pa.record_batch(arrays, names=[*base_cols, *PAGE_COLUMNS])

    return pages.mapInArrow(
        parse_batches,
        StructType(
            [*base_schema, *(StructField(name, StringType()) for name in PAGE_COLUMNS)]
        ),
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
