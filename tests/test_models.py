"""Tests for models on held-out rows and exploratory tools against reference implementations. Texts built here are synthetic."""

import json
import math
import random
import re
import statistics
import tracemalloc
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from docketry.jobs import training
from docketry.models import claim_amounts, text_labels, themes, trial_days, win_factors
from docketry.queries import common_sql
from docketry.sources.storage import materialize
from docketry.sources.tables import load
from tests.brute_force import group_rows
from tests.support import create_df, read_rows, collect_rows, run_sql


def _read_latest_labels(data_dir, column):
    reviews = sorted(
        read_rows(data_dir, "review_labels"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    return {row["doc_id"]: row[column] for row in reviews if row[column] is not None}


def _check_labels(rows, data_dir, labels):
    doc_ids = [row["doc_id"] for row in read_rows(data_dir, "decision_texts")]
    expected = [
        (doc_id, labels.get(doc_id), doc_id in labels and doc_id % 5 == 0)
        for doc_id in doc_ids
    ]
    assert sorted(
        (row["doc_id"], row["label"], row["held_out"]) for row in rows
    ) == sorted(expected)


def _read_quality_report(output):
    return json.loads(next(Path(output, "quality").glob("part-*")).read_text())


def test_cause_classifier_handles_high_cardinality_labels(spark):
    def make_decision(n):
        class_phrase = chr(0x5000 + n // 5) + chr(0x6000 + n // 5)
        return {
            "doc_id": n,
            "cause": f"纠纷{n // 5}",
            "body": f"本院认为，{class_phrase}，属实。",
        }

    predictions_df = text_labels.fit_causes(
        create_df(spark, "decision_texts", map(make_decision, range(5500)))
    ).predictions
    assert predictions_df.where("predicted = label").count() == 5500


@pytest.mark.parametrize("labels", [[], ["败诉"], ["败诉", "胜", ""]])
def test_outcome_classifier_handles_minimal_training_data(spark, labels):
    decisions_df = create_df(
        spark,
        "decision_texts",
        [{"doc_id": n, "body": [None, "", "正文"][n % 3]} for n in range(1, 7)],
    )
    reviews = [
        {"review_id": n, "doc_id": n, "outcome": label}
        for n, label in [*enumerate(labels, start=1), (5, "留出")]
    ]
    predictions = text_labels.fit_outcomes(
        decisions_df, create_df(spark, "review_labels", reviews)
    ).predictions.collect()
    assert len(predictions) == 6 and {row.predicted for row in predictions} <= set(
        labels or [None]
    )


def _extract_amounts(body):
    matches = re.findall(r"([0-9０-９，,]+\.?[0-9０-９]*)\s*(万?)元", body or "")
    values = (
        float("0" + re.sub("[，,]", "", number)) * (10_000 if unit else 1)
        for number, unit in matches
    )
    return [value for value in values if value > 0]


def test_claim_model_predicts_amount_stated_in_text(
    spark, data_dir, sample_dir, tmp_path
):
    inputs = f"{data_dir}/decision_texts.parquet", f"{data_dir}/review_labels.parquet"
    rows = collect_rows(training.train_claim_model(spark, *inputs, str(tmp_path)).rows)
    _check_labels(rows, data_dir, _read_latest_labels(data_dir, "claim_amount"))
    amounts_by_doc = {
        row["doc_id"]: _extract_amounts(row["body"])
        for row in read_rows(data_dir, "decision_texts")
    }
    assert all(
        row["predicted"] in (amounts_by_doc[row["doc_id"]] or [None]) for row in rows
    )
    if data_dir == sample_dir:
        eval_rows = [row for row in rows if row["held_out"] and row["predicted"]]
        assert (
            statistics.mean(
                abs(row["predicted"] - row["label"]) <= 0.005 for row in eval_rows
            )
            >= 0.85
        )
        reloaded_predictions_df = claim_amounts.predict_claims(
            PipelineModel.load(f"{tmp_path}/model"),
            load(spark, data_dir, "decision_texts"),
        )
        assert dict(reloaded_predictions_df.collect()) == {
            row["doc_id"]: row["predicted"] for row in rows
        }


def test_trial_days_model_beats_median_baseline(spark, sample_dir, tmp_path):
    rows = collect_rows(
        training.train_trial_days_model(
            spark, f"{sample_dir}/case_rows.parquet", str(tmp_path)
        ).rows
    )
    latest_exports = {
        row["source_file"]: row
        for row in run_sql(f"SELECT * FROM {common_sql.LATEST_EXPORTS}", sample_dir)
    }
    assert len(rows) == len(latest_exports)
    for row in rows:
        export_row = latest_exports[row["source_file"]]
        days_match = re.fullmatch(
            "[0-9]{1,9}", (export_row["trial_days"] or "").strip()
        )
        assert row["label"] == (int(days_match[0]) if days_match else None)
        assert row["held_out"] == (
            bool(days_match) and export_row["exported_at"] >= datetime(2026, 9, 10)
        )
        assert 0 <= row["predicted_days"] < 10_000

    median = statistics.median(
        row["label"] for row in rows if row["label"] is not None and not row["held_out"]
    )
    held_out = [row for row in rows if row["held_out"]]
    mae = statistics.mean(abs(row["predicted_days"] - row["label"]) for row in held_out)
    assert mae <= 0.75 * statistics.mean(abs(median - row["label"]) for row in held_out)
    assert _read_quality_report(tmp_path)["mean_absolute_error"] == pytest.approx(mae)

    unseen_df = create_df(
        spark, "case_rows", [{"court": "未见法院", "cause": "未见纠纷"}, {}]
    )
    predictions_df = trial_days.predict_trial_days(
        PipelineModel.load(f"{tmp_path}/model"), unseen_df
    )
    assert all(
        median / 3 < row.predicted_days < median * 3 for row in predictions_df.collect()
    )


@pytest.mark.parametrize("days", ["0", "30"])
def test_trial_days_model_predicts_constant_label_exactly(spark, days):
    rows = [
        {"source_file": name, "exported_at": datetime(2026, 7, 1), "trial_days": days}
        for name in "ab"
    ]
    predictions_df = trial_days.fit_trial_days(
        create_df(spark, "case_rows", rows)
    ).predictions
    assert {row.predicted_days for row in predictions_df.collect()} == {float(days)}


def test_win_odds_ratios_are_empty_for_single_class_input(spark):
    rows = [
        {"source_file": "a", "exported_at": datetime(2026, 7, 1), "outcome": "原告胜诉"}
    ]
    assert win_factors.estimate_win_odds_ratios(
        create_df(spark, "case_rows", rows)
    ).isEmpty()


def test_summarize_themes_recovers_known_clusters(spark):
    templates = [
        "经核验{}签名真实故合同有效",
        "因{}账号遭冒用该签署无效",
        "通知短信由{}平台发出",
    ]
    rng = random.Random(0)
    template_ids = rng.choices(range(3), weights=[5, 3, 1], k=120)
    bodies = [
        f"另案第{n}段。{rng.choice('甲乙丙丁')}方{templates[template_id].format('岚契电子签')}。余略"
        for n, template_id in enumerate(template_ids)
    ]
    decisions_df = create_df(
        spark,
        "decision_texts",
        [{"doc_id": n, "body": body} for n, body in enumerate([*bodies, None, "无关"])],
    )

    examples_by_theme = group_rows(
        collect_rows(themes.summarize_themes(decisions_df, n_themes=3)), "theme_no"
    )
    for template_id in range(3):
        examples = examples_by_theme[template_id + 1]
        assert sorted(row["example_no"] for row in examples) == [1, 2, 3]
        assert {
            (template_ids[row["doc_id"]], row["n_passages"]) for row in examples
        } == {(template_id, template_ids.count(template_id))}


def _cosine_similarity(left: dict, right: dict) -> float:
    squared_norms = [
        sum(weight**2 for weight in vector.values()) for vector in (left, right)
    ]
    return sum(
        left[key] * right[key] for key in left.keys() & right.keys()
    ) / math.sqrt(max(math.prod(squared_norms), 1))


def _materialize_vectors(spark, n_rows):
    vector_expr = "transform(sequence(0, 19), n -> named_struct('feature', hash(id DIV 10 + n), 'weight', 1))"
    return materialize(
        spark.range(0, n_rows, 1, 2).selectExpr(
            "id", "id % 20 = 0 AS wanted", f"{vector_expr} AS vector"
        )
    )
