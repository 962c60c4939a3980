"""Tests that HTML parsing uses bounded memory regardless of Arrow batch size. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from docketry.operators.markup import parse_markup
from docketry.plans.pages import extract_page_parts
from tests.support import create_df


def _make_lines(page_no: int, n_lines: int) -> list[str]:
    return [f"第{page_no}篇第{line_no}段" + "文" * 300 for line_no in range(n_lines)]


def _make_page(lines: list[str]) -> str:
    return (
        '<body><div class="PDF_box">'
        + "".join(f"<p>{line}</p>" for line in lines)
        + "</div></body>"
    )


def test_peak_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    pages_df = spark.createDataFrame([], "number long, html string")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda _, func, schema: func)
    parse_batches = parse_markup(pages_df)

    def measure_peak_bytes(n_pages):
        batch = pa.record_batch(
            {
                "number": range(n_pages),
                "html": [_make_page(_make_lines(n, 5)) for n in range(n_pages)],
            }
        )
        tracemalloc.start()
        try:
            assert sum(map(len, parse_batches(iter([batch[:0], batch])))) == n_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_bytes = measure_peak_bytes(300)
    assert measure_peak_bytes(3000) < 1.5 * baseline_bytes


def test_extracts_full_main_text_with_bounded_worker_memory(spark, monkeypatch):
    lines_by_file = {
        f"{n}.html": _make_lines(n, 400 if n == 700 else n % 10) for n in range(3000)
    }
    files = [
        {"source_file": name, "content": _make_page(lines).encode()}
        for name, lines in lines_by_file.items()
    ]
    pages_df = create_df(spark, "raw_pages", files).coalesce(1)
    peak_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(pages_df).mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run(batches):
            input_batches = list(batches)
            list(
                func([input_batches[0][:1]])
            )  # Warm up to exclude lazy imports from the measurement.
            tracemalloc.start()
            try:
                yield from func(input_batches)
                peak_bytes.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, run, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", traced_map_in_arrow)
    actual = (
        extract_page_parts(pages_df)
        .select("source_file", "container", "main_text")
        .collect()
    )
    assert sorted(actual) == sorted(
        (name, "PDF_box", "\n".join(lines)) for name, lines in lines_by_file.items()
    )
    assert 0 < peak_bytes.value < 4 << 20


@pytest.mark.parametrize("chosen, batch_bytes", [(None, 3 << 20), ("1m", 1 << 20)])
def test_arrow_batches_respect_byte_limit_without_truncating_pages(
    spark, monkeypatch, chosen, batch_bytes
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    lines_by_file = {
        f"{n}.html": _make_lines(n, 5000 if n == 700 else 5) for n in range(3000)
    }
    files = [
        {"source_file": name, "content": _make_page(lines).encode()}
        for name, lines in lines_by_file.items()
    ]
    pages_df = create_df(session, "raw_pages", files).coalesce(1)
    peak_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(pages_df).mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run(batches):
            input_batches = list(batches)
            # Exclude the last page of each batch, which may overshoot the limit by any amount.
            peak_bytes.add(max(batch["html"][:-1].nbytes for batch in input_batches))
            yield from func(input_batches)

        return map_in_arrow(df, run, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", traced_map_in_arrow)
    actual = extract_page_parts(pages_df).select("source_file", "main_text").collect()
    assert sorted(actual) == sorted(
        (name, "\n".join(lines)) for name, lines in lines_by_file.items()
    )
    assert batch_bytes / 2 < peak_bytes.value <= batch_bytes
