"""Tests that each pipeline stage drops exactly the rows it targets. All texts are synthetic."""

import hashlib
import random

import pytest

import corpus_pipeline
from docketry.llm.queries import TABLE_SCHEMAS
from docketry.sources.storage import materialize
from tests.llm.corpus import random_text, collect_sorted_tuples, with_clashing_columns


@pytest.fixture
def texts(spark, tmp_path) -> dict:
    rng = random.Random(0)
    benchmark_text = random_text(rng, 20)
    clean_texts = [random_text(rng, 100) for _ in range(6)]
    bad_texts = {
        10: None,
        11: "1 2 3",
        20: clean_texts[0].replace(" ", "\n"),
        30: f"{clean_texts[1]} more",
        40: f"See: {benchmark_text}!",
    }
    bad_texts |= {12: "", 13: "Это текст на языке, которого модель не знает"}
    spark.createDataFrame(
        [(1, benchmark_text)], TABLE_SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return dict(zip([0, 1, 2, 3, 4, None], clean_texts)) | bad_texts


def table(spark, rows):
    full_rows = [
        (doc_id, text, "xx" if doc_id and doc_id != 13 else None, None, None)
        for doc_id, text in rows
    ]
    return spark.createDataFrame(full_rows, TABLE_SCHEMAS["documents"])


def test_each_stage_drops_only_expected_rows(spark, tmp_path, texts):
    docs = with_clashing_columns(table(spark, [*texts.items(), (2, texts[2])]))
    columns, remaining_ids = docs.columns, [*texts, 2]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12, 13], [2, 20], [30], [40]]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.columns == columns
        assert collect_sorted_tuples(docs, "doc_id", "text", "Score") == sorted(
            ((n, texts[n], "Score") for n in remaining_ids), key=repr
        )

    encoded = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    expected = {
        doc_id: hashlib.sha256(texts[doc_id].encode()).hexdigest()
        for doc_id in remaining_ids
    }
    assert dict(collect_sorted_tuples(encoded, "doc_id", "decoded_sha256")) == expected


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3]),
        ("exact_dedup", [1, 3]),
        ("near_dedup", [1, 3]),
        ("decontamination", [1, 2, 3]),
        ("byte_bpe", [1, 2, 3]),
    ],
)
def test_stage_handles_null_empty_and_very_long_texts(
    spark, tmp_path, texts, name, kept
):
    docs = table(
        spark, [(1, None), (2, ""), (3, random_text(random.Random(1), 150_000))]
    )
    assert collect_sorted_tuples(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)), "doc_id"
    ) == [(n,) for n in kept]


def test_pipeline_handles_empty_table(spark, tmp_path, texts):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "packed_ids",
    ]
