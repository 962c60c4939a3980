"""Tests for joining sparse results without shuffling unmatched rows. All texts and addresses are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from docketry.llm import pii
from docketry.llm.rows import row_key, join_sparse_results
from docketry.sources.storage import materialize
from tests.llm.corpus import documents
from tests.support import collect_exchanges


def flag_docs(docs):
    join_key = row_key("doc_id", "text")
    matches = (
        docs.where("text LIKE 'hit%'")
        .select(join_key, F.length("text").alias("n"))
        .distinct()
    )
    return join_sparse_results(docs, join_key, matches, n=F.zeroifnull("n"))


def test_each_row_gets_matching_result_or_default(spark):
    rows = [
        (1, "hit"),
        (1, "hit"),
        (1, "miss"),
        (None, "hit too"),
        (None, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
    ]
    docs = documents(spark, rows).withColumns(
        {"N": F.lit("replaced"), "row": F.lit(1), "row_key": F.lit(2)}
    )
    actual = flag_docs(docs).select("doc_id", "text", "n", "row", "row_key").collect()
    expected = [
        (doc_id, text, len(text) if (text or "").startswith("hit") else 0, 1, 2)
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert flag_docs(docs.limit(0)).isEmpty()


def test_redaction_shuffles_few_rows_without_pii(spark):
    rows = [
        (doc_id, "write to a@b.example" if doc_id < 10 else "nothing here")
        for doc_id in range(2000)
    ]
    redacted = pii.redact(pii.find_personal_data(materialize(documents(spark, rows))))
    assert Counter(row.text for row in redacted.collect()) == {
        "write to [EMAIL]": 10,
        "nothing here": 1990,
    }
    assert max(exchange.n_rows for exchange in collect_exchanges(redacted)) <= 15


def test_unselected_text_column_is_not_shuffled(spark):
    counts = flag_docs(
        materialize(documents(spark, enumerate(["hit", "miss"])))
    ).select("doc_id", "n")
    assert not any(
        "string" in dtype
        for exchange in collect_exchanges(counts)
        for dtype in exchange.types
    )
