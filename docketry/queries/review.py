"""Queries for manual review of the extraction rules."""

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.case_table import merge_reviews, write_review_queue
from docketry.plans import corrections, review
from docketry.sources.storage import scratch_path
from docketry.sources.tables import load, table_path


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed rows flagged for review, with the reasons and an evidence snippet."""
    return write_review_queue(
        spark, table_path(data_dir, "preview_rows"), scratch_path(spark, "queue")
    ).rows


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of up to five cases per province and outcome, with sampling weights."""
    return review.stratified_sample(load(spark, data_dir, "case_rows"))


def rule_review_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of outcome rules against manual labels to show each rule's misclassifications."""
    return review.rule_confusion_matrix(
        load(spark, data_dir, "decision_texts"), load(spark, data_dir, "review_labels")
    )


def claim_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure claim extraction accuracy per keyword against manually labeled amounts."""
    return review.claim_rule_accuracy(
        load(spark, data_dir, "decision_texts"), load(spark, data_dir, "review_labels")
    )


def claim_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions whose extracted claim is wrong or missing because it was written in units of ten thousand."""
    return review.claim_unit_audit(load(spark, data_dir, "decision_texts"))


def rule_phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases that predict the outcome of decisions the rules cannot classify."""
    return review.phrase_candidates(
        load(spark, data_dir, "decision_texts"), load(spark, data_dir, "review_labels")
    )


def review_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision's outcome and amounts after manual corrections, flagging conflicting reviews."""
    decisions_path, labels_path, provinces_path = (
        table_path(data_dir, name)
        for name in ("decision_texts", "review_labels", "provinces")
    )
    merged_df = merge_reviews(
        spark,
        decisions_path,
        labels_path,
        scratch_path(spark, "corrected"),
        provinces=provinces_path,
    ).rows
    numeric_columns = "claim_amount", "judgment_amount", "support_rate"
    return merged_df.select(
        "doc_id",
        "outcome",
        *numeric_columns,
        *corrections.REVIEW_ID_COLUMNS.values(),
        "disputed"
    )


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected inter-rater agreement, which bounds how well any rule can match the labels."""
    return corrections.compute_reviewer_agreement(
        load(spark, data_dir, "review_labels")
    )


def rule_bias_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outcome's rule-based share with its true share as estimated from manual labels."""
    decisions_df = load(spark, data_dir, "decision_texts")
    reviews_df = load(spark, data_dir, "review_labels")
    return corrections.estimate_outcome_shares(decisions_df, reviews_df)
