"""Test that the CLI writes query results and returns a nonzero exit code when a table is missing."""

import re

from docketry.llm.__main__ import main
from tests.brute_force import group_rows
from tests.support import read_rows


def test_writes_query_result_as_parquet(spark, tiny_dir, tmp_path):
    assert main(["page_texts", tiny_dir, f"{tmp_path}/texts"]) == 0
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        read_rows(tiny_dir, "pages")
    )


def test_writes_conversation_trie_and_repaired_conversations(spark, tiny_dir, tmp_path):
    for query in ("conversation_trie", "mended_conversations"):
        assert main([query, tiny_dir, f"{tmp_path}/{query}.parquet"]) == 0
    nodes = read_rows(tmp_path, "conversation_trie")
    turns = read_rows(tiny_dir, "conversations")
    stored_chars, input_chars = (
        sum(len(row["text"] or "") for row in rows) for rows in (nodes, turns)
    )
    assert [root["saved_tokens"] for root in group_rows(nodes, "depth")[0]] == [
        input_chars - stored_chars
    ]
    repaired = group_rows(
        sorted(
            read_rows(tmp_path, "mended_conversations"), key=lambda row: row["turn"]
        ),
        "conv_id",
    )
    assert repaired and all(
        re.fullmatch("s?(ua)+", "".join(row["role"][0] for row in conversation))
        for conversation in repaired.values()
    )


def test_missing_table_fails_and_reports_table_name(spark, tmp_path, capsys):
    assert main(["page_texts", str(tmp_path), f"{tmp_path}/texts"]) == 1
    assert "table pages" in capsys.readouterr().err
