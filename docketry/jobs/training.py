"""Model training jobs. Each overwrites ``model``, ``predictions`` and ``quality`` in its output folder."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.jobs.common import JobResult, run_concurrently
from docketry.models.claim_amounts import fit_claim_amounts
from docketry.models.common import Fitted
from docketry.models.phrases import PhraseClassifier
from docketry.models.text_labels import fit_causes, fit_outcomes
from docketry.models.trial_days import HOLD_OUT_FROM, fit_trial_days
from docketry.sources.storage import write_with_metrics
from docketry.sources.tables import read_table, spread

log = logging.getLogger(__name__)


def _save_model_and_predictions(
    spark: SparkSession, fitted: Fitted, output: str
) -> JobResult:
    is_held_out = F.col("held_out")
    metric_exprs = {
        "n_training": F.count_if(F.col("label").isNotNull() & ~is_held_out),
        "n_held_out": F.count_if(is_held_out),
    }
    metric_exprs |= {
        name: F.avg(F.when(is_held_out, value.cast("double")))
        for name, value in fitted.quality.items()
    }

    def save_predictions() -> JobResult:
        predictions_df, metrics = write_with_metrics(
            fitted.predictions, f"{output}/predictions", **metric_exprs
        )
        report_df = spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in metrics.items())
        )
        report_df.write.mode("overwrite").json(f"{output}/quality")
        log.info("Held-out quality of %s: %s", output, metrics)
        return JobResult(predictions_df, metrics)

    def save_model() -> None:
        if isinstance(fitted.model, PhraseClassifier):
            fitted.model.save(f"{output}/model")
        elif fitted.model is not None:
            fitted.model.write().overwrite().save(f"{output}/model")

    return run_concurrently(spark, save_predictions, save_model)[0]


def _texts(spark: SparkSession, path: str) -> DataFrame:
    return spread(read_table(spark, path, "decision_texts"))


def train_outcome_model(
    spark: SparkSession, decisions: str, reviews: str, output: str
) -> JobResult:
    """Train an outcome classifier on manual labels and score all decisions, even those the rules leave undetermined."""
    return _save_model_and_predictions(
        spark,
        fit_outcomes(
            _texts(spark, decisions), read_table(spark, reviews, "review_labels")
        ),
        output,
    )


def train_cause_model(spark: SparkSession, decisions: str, output: str) -> JobResult:
    """Train a text classifier to impute the cause where the site's value is blank or a placeholder."""
    return _save_model_and_predictions(
        spark, fit_causes(_texts(spark, decisions)), output
    )


def train_claim_model(
    spark: SparkSession, decisions: str, reviews: str, output: str
) -> JobResult:
    """Train a model to identify which amount in a decision is the main claim."""
    return _save_model_and_predictions(
        spark,
        fit_claim_amounts(
            _texts(spark, decisions), read_table(spark, reviews, "review_labels")
        ),
        output,
    )


def train_trial_days_model(
    spark: SparkSession,
    case_rows: str,
    output: str,
    *,
    hold_out_from: date = HOLD_OUT_FROM,
) -> JobResult:
    """Train a case duration model on rows exported before ``hold_out_from`` and predict the duration for every file."""
    return _save_model_and_predictions(
        spark,
        fit_trial_days(read_table(spark, case_rows, "case_rows"), hold_out_from),
        output,
    )
