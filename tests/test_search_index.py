"""Indexed searches return the same hits as a full scan while reading little data. Injected texts are synthetic."""

import random
from datetime import date

import pytest

from docketry.errors import MissingInputError
from docketry.jobs import search
from docketry.plans.search import verify_candidates
from docketry.sources import search_index
from docketry.sources.search_index import SearchIndex
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    collect_scan_metrics,
    settings,
    write_rows,
)


def reference_hits(
    decisions: list[dict], keywords, start_date=None, end_date=None
) -> list[dict]:
    return [
        {"keyword": keyword, "doc_id": row["doc_id"], "judge_date": row["judge_date"]}
        | {
            "first_at": row["body"].find(keyword) + 1,
            "n_hits": row["body"].count(keyword),
        }
        for keyword in set(filter(None, keywords))
        for row in decisions
        if keyword in (row["body"] or "")
        and (
            start_date is None
            or row["judge_date"]
            and start_date <= row["judge_date"] <= end_date
        )
    ]


def candidates(index: SearchIndex, keywords, *date_range):
    return index.candidates(
        index.spark.createDataFrame(
            [(keyword,) for keyword in keywords], "keyword string"
        ),
        *date_range,
    )


@pytest.fixture(scope="module")
def sample_index(spark, sample_dir, tmp_path_factory) -> SearchIndex:
    base_dir = tmp_path_factory.mktemp("search")
    decisions = read_rows(sample_dir, "decision_texts")
    decisions[7]["body"] = f"{decisions[7]['body']}𠮷鼎鼐"
    with settings(spark, {"spark.docketry.textsPerShelf": "16"}):
        search.build_search_index(
            spark,
            write_rows(base_dir, "decision_texts", decisions),
            f"{base_dir}/index",
        )
    return SearchIndex(spark, f"{base_dir}/index")


@pytest.mark.parametrize(
    "many", [False, True], ids=["pushed to the scan", "behind a filter"]
)
def test_hits_match_reference_regardless_of_batch_boundaries(
    spark, awkward_dir, tmp_path, monkeypatch, as_if_large, many
):
    if many:
        monkeypatch.setattr(search_index, "_MAX_PUSHED_VALUES", 3)
    decisions = read_rows(awkward_dir, "decision_texts")
    rng = random.Random(many)
    rng.shuffle(decisions)
    corpus = "".join(row["body"] or "" for row in decisions[:40])
    keywords = [
        corpus[
            (offset := rng.randrange(len(corpus))) : offset + rng.choice([1, 2, 3, 9])
        ]
        for _ in range(60)
    ]
    keywords += [
        None,
        "",
        ".",
        "(附",
        "100%",
        "😀",
        "😀😀😀",
        "甲" * 19,
        "\n",
        " ",
        "没有",
        "岚契电子签",
        "岚契电子签",
    ]
    index = SearchIndex(spark, str(tmp_path))
    split_at = rng.randrange(50, 300)
    with settings(spark, {"spark.docketry.textsPerShelf": "40"}):
        index.build(
            create_df(spark, "decision_texts", decisions[:split_at] + decisions[:3])
        )
        added_counts = [
            index.add(create_df(spark, "decision_texts", rows)).count()
            for rows in (decisions[split_at - 9 :], decisions)
        ]
    assert added_counts == [len(decisions) - split_at, 0]

    for date_range in (), (date(2000, 1, 1), date(2024, 5, 5)):
        assert_same_rows(
            verify_candidates(candidates(index, keywords, *date_range)),
            reference_hits(decisions, keywords, *date_range),
        )


def test_rare_keyword_or_narrow_date_range_prunes_text_scan(sample_index):
    full_scan = collect_scan_metrics(sample_index.decisions(), "/texts/")
    rare_keyword_scan = collect_scan_metrics(
        candidates(sample_index, ["𠮷鼎鼐"]), "/texts/"
    )
    assert (
        full_scan.n_files > 30
        and rare_keyword_scan.n_files == 1
        and rare_keyword_scan.n_rows <= 16
    )
    assert (
        collect_scan_metrics(candidates(sample_index, ["鼐鼎"]), "/texts/").n_files == 0
    )
    one_month_df = candidates(
        sample_index, ["原告"], date(2025, 3, 1), date(2025, 3, 31)
    )
    assert (
        one_month_df.count() > 0
        and collect_scan_metrics(one_month_df, "/texts/").n_rows < full_scan.n_rows / 8
    )


@pytest.mark.parametrize(
    "options", [{}, {"keyword": "违", "simple_search": True}, {"keyword": ""}], ids=str
)
def test_indexed_search_matches_table_scan(spark, sample_index, tmp_path, options):
    table_path = sample_index.path.replace("/index", "/decision_texts.parquet")
    expected = collect_rows(
        search.search_decisions(spark, table_path, f"{tmp_path}/a", **options).rows
    )
    actual_df = search.search_decisions(
        spark.newSession(), sample_index.path, f"{tmp_path}/b", **options
    ).rows
    assert expected
    assert_same_rows(actual_df, expected)


def test_interrupted_append_has_no_effect_and_rebuild_compacts_segments(
    spark, tmp_path, monkeypatch
):
    index_path = f"{tmp_path}/index"
    day1_path, day2_path = (
        write_rows(
            tmp_path, "decision_texts", [{"doc_id": n, "body": "甲乙"}], f"day{n}"
        )
        for n in (1, 2)
    )

    def search_doc_ids() -> list[int]:
        hits_df = search.search_keywords(
            spark, index_path, f"{tmp_path}/hits", keywords=["甲"]
        ).rows
        return sorted(hit.doc_id for hit in hits_df.collect())

    def fail_write(*_):
        raise InterruptedError("stopped between the texts and their grams")

    with pytest.raises(MissingInputError, match="build one first"):
        search.extend_search_index(spark, day1_path, index_path)
    search.build_search_index(spark, day1_path, index_path)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(search_index, "write_table", fail_write)
        search.extend_search_index(spark, day2_path, index_path)
    assert search_doc_ids() == [1]
    search.extend_search_index(spark, day2_path, index_path)
    assert search.build_search_index(spark, index_path, index_path).figures == {
        "n_indexed": 2
    } and search_doc_ids() == [1, 2]
    assert all(
        "/texts/000002/" in file
        for file in SearchIndex(spark, index_path).decisions().inputFiles()
    )


def test_withdrawn_decisions_are_excluded_until_added_again(spark, tmp_path):
    index = SearchIndex(spark, f"{tmp_path}/index")
    decisions = [
        {"doc_id": n, "judge_date": None, "body": "甲乙" * n} for n in (1, 2, 3)
    ]
    corrected = decisions[1] | {"body": "丙甲"}
    withdrawn_path = write_rows(
        tmp_path, "decision_texts", [{"doc_id": n} for n in (2, 2, 3, 9, None)]
    )
    index.build(create_df(spark, "decision_texts", decisions))
    assert [
        search.withdraw_decisions(spark, withdrawn_path, index.path).figures[
            "n_withdrawn"
        ]
        for _ in range(2)
    ] == [2, 0]

    current = [decisions[0], corrected]
    assert index.add(create_df(spark, "decision_texts", current)).count() == 1
    assert_same_rows(
        verify_candidates(candidates(index, ["甲", "甲乙"])),
        reference_hits(current, ["甲", "甲乙"]),
    )
    index.build(index.decisions())
    assert_same_rows(index.decisions().select("doc_id", "judge_date", "body"), current)
