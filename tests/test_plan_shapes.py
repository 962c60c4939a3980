"""Performance-critical query plans avoid unnecessary scans, shuffles and Python execution."""

import re

import pytest
from pyspark.sql import functions as F

from docketry.operators.dictionary import TermFinder
from docketry.plans import cases, extraction, fetching, pages, worklist
from docketry.queries import catalog
from docketry.sources.inputs import read_pages
from docketry.sources.tables import load
from tests.support import collect_exchanges, executed_plan, settings


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[-:] Exchange ", plan))


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_field_extraction_avoids_shuffles_and_python_udfs(spark, tiny_dir):
    plan = executed_plan(
        extraction.decision_fields(
            load(spark, tiny_dir, "decision_texts"), load(spark, tiny_dir, "provinces")
        )
    )
    assert columns_read(plan) == [{"doc_id", "court", "cause", "body"}]
    assert not re.search("Exchange|Python|Arrow|Join", plan)


def test_each_page_is_parsed_once_without_a_shuffle(spark, tiny_dir):
    plan = executed_plan(pages.parse_pages(load(spark, tiny_dir, "raw_pages")))
    assert plan.count("MapInArrow") == 1 and count_shuffles(plan) == 0


def test_read_pages_shuffles_only_paths_and_worklist_skips_file_contents(
    spark, awkward_dir, tmp_path, as_if_large
):
    (tmp_path / "a.html").write_text("<p>a")
    pages_df = read_pages(spark, str(tmp_path))
    assert [
        exchange.columns
        for exchange in collect_exchanges(
            pages.parse_pages(pages_df.select("source_file", "content"))
        )
    ] == [{"source_file", "file_path"}]
    entries_df, _ = worklist.entries_and_verdicts(
        load(spark, awkward_dir, "list_files")
    )
    worklist_df = worklist.build_worklist(entries_df, pages_df)
    assert not re.search("read_files|from_json", executed_plan(worklist_df))
    (n_shuffled,) = (
        exchange.n_rows
        for exchange in collect_exchanges(worklist_df)
        if "url" in exchange.columns
    )
    assert (
        n_shuffled == entries_df.where("url IS NOT NULL").count() < entries_df.count()
    )


def test_fetched_pages_shuffles_response_bodies_once(spark, tiny_dir, as_if_large):
    responses_df = load(spark, tiny_dir, "fetch_responses")
    entries_df, _ = worklist.entries_and_verdicts(load(spark, tiny_dir, "list_files"))
    fetched_df = fetching.fetched_pages(
        fetching.resolve_fetch_status(
            worklist.build_worklist(entries_df, None), responses_df
        ),
        responses_df,
    )
    assert (
        sum("binary" in exchange.types for exchange in collect_exchanges(fetched_df))
        == 1
    )


def test_large_dictionary_shuffle_size_scales_with_match_count(spark, as_if_large):
    texts_df = spark.range(200).select(
        "id", F.concat(F.repeat(F.md5(F.col("id").cast("string")), 50), F.lit("<7>"))
    )
    terms_df = spark.range(1000).select(F.format_string("<%d>", "id").alias("term"))
    with settings(spark, {"spark.docketry.maxBroadcastChars": "10"}):
        matches_df = TermFinder(terms_df).find(texts_df.toDF("id", "text"), "text")
    assert (
        max(
            exchange.n_rows
            for exchange in collect_exchanges(matches_df)
            if "id" in exchange.columns
        )
        < 1000
        and matches_df.count() == 200
    )


def test_current_cases_uses_one_scan_and_no_join(spark, tiny_dir):
    plan = executed_plan(cases.current_cases(load(spark, tiny_dir, "case_rows")))
    assert len(columns_read(plan)) == 1 and "Join" not in plan


def test_current_cases_uses_one_shuffle_and_one_sort(spark, tiny_dir):
    plan = executed_plan(cases.current_cases(load(spark, tiny_dir, "case_rows")))
    assert count_shuffles(plan) == 1 and plan.count("Sort [") == 1


def test_history_uses_one_shuffle(spark, tiny_dir):
    assert (
        count_shuffles(executed_plan(cases.history(load(spark, tiny_dir, "case_rows"))))
        == 1
    )
