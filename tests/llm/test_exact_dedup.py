"""Test exact deduplication with the digest index, within and across batches."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from docketry.errors import InvalidConfigError
from docketry.llm import queries, queries_sql
from docketry.llm.exact_dedup import DigestIndex
from tests.llm.corpus import documents, collect_sorted_tuples, with_clashing_columns
from tests.support import assert_same_rows, collect_exchanges, executed_plan, run_sql

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_same_rows(result_df, run_sql(queries_sql.EXACT_DUPLICATES, sample_dir))


def test_deduplication_matches_grouping_by_normalised_text(spark, tmp_path):
    rng = random.Random(0)
    ids_by_text = defaultdict(list)
    rows = [
        (n, "".join(rng.choices("aA \t\n\r\v\f\xa0", k=rng.randrange(5))) or None)
        for n in range(1000)
    ]
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (n, doc_ids[0], len(doc_ids), n == doc_ids[0])
        for doc_ids in ids_by_text.values()
        for n in doc_ids
    ]
    result_df = DigestIndex(spark, str(tmp_path)).add(documents(spark, rows), "all")
    assert sorted(collect_sorted_tuples(result_df, *RESULT_COLUMNS)) == sorted(expected)


def test_deduplicates_later_batches_against_stored_index(spark, tmp_path):
    path = f"{tmp_path}/it's an index"
    DigestIndex(spark, path, n_buckets=4).add(
        documents(spark, [(7, "a b"), (8, "c")]), "monday"
    )
    next_batch_df = documents(spark, [(1, "a \n\tb"), (3, "d"), (2, "d")])
    expected = [(1, 7, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    for _ in range(2):
        index = DigestIndex(spark.newSession(), path)
        assert (
            collect_sorted_tuples(
                DigestIndex(spark, path).add(next_batch_df, "tuesday"), *RESULT_COLUMNS
            )
            == expected
        )
        assert collect_sorted_tuples(index.entries(), "keep_id", "batch") == [
            (2, "tuesday"),
            (7, "monday"),
            (8, "monday"),
        ]
    assert DigestIndex(spark, path).keep_new(next_batch_df, "wednesday").isEmpty()
    with pytest.raises(InvalidConfigError, match="4 buckets"):
        DigestIndex(spark, path, n_buckets=5)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=4)
    index.add(documents(spark, [(n, str(n)) for n in range(50)]), "first")
    plan = executed_plan(
        index.unseen(
            spark.range(99).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert len(re.findall(r"[-:] Exchange ", plan)) == 1


def test_keep_new_shuffles_text_column_once(spark, tmp_path):
    docs_df = spark.range(99).selectExpr("id AS doc_id", "string(id % 50) AS text")
    deduped_df = DigestIndex(spark, str(tmp_path)).keep_new(docs_df, "first")
    assert (
        sum(
            any("text:string" in dtype for dtype in exchange.types)
            for exchange in collect_exchanges(deduped_df)
        )
        == 1
    )


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = "word \n" * 500_000 + " " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "x"),
        (4, "x"),
        (4, "y"),
        (None, "x"),
        (None, "z"),
        (5, long_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    index = DigestIndex(spark, str(tmp_path))
    result_df = index.add(docs_df, "odd")
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (None, 4, 3, False),
        (None, None, 1, True),
    ]
    assert (
        result_df.where("doc_id = 5").first().text_sha256
        == hashlib.sha256(b"word " * 500_000).hexdigest()
    )
    deduped_df = index.keep_new(docs_df, "odd")
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(1,), (3,), (4,), (4,), (5,), (None,)]
    assert index.add(docs_df.limit(0), "nothing").isEmpty()
