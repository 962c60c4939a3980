"""Text classifiers for a decision's outcome and cause.

Decisions are mostly boilerplate, which outweighs the few informative words, so only phrases significantly associated
with a label contribute to its score. Load a saved model with ``PhraseClassifier.load``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.models.common import (
    Fitted,
    stated_cause,
    training_rows,
    with_held_out,
    without_reposts,
)
from docketry.models.phrases import PhraseClassifier
from docketry.plans.review import latest_labels
from docketry.sources.storage import materialize


def _fit_text_classifier(labelled_df: DataFrame) -> Fitted:
    split_df = with_held_out(labelled_df)
    train_df = training_rows(split_df)
    text_ids = materialize(
        train_df.select("doc_id", F.xxhash64("body", "label").alias("text_id"))
    )
    model = PhraseClassifier.fit(without_reposts(train_df, text_ids))
    predictions = model.predict(split_df).select(
        "doc_id", "label", "held_out", "predicted"
    )
    return Fitted(
        model, predictions, {"accuracy": F.col("predicted").eqNullSafe(F.col("label"))}
    )


def fit_outcomes(decisions: DataFrame, reviews: DataFrame) -> Fitted:
    """Train on manually labelled outcomes and predict the outcome for every decision."""
    labels = materialize(latest_labels(reviews, "outcome"))
    return _fit_text_classifier(
        decisions.select("doc_id", "body").join(labels, "doc_id", "left")
    )


def fit_causes(decisions: DataFrame) -> Fitted:
    """Train on decisions that state a cause and predict the cause for every decision."""
    return _fit_text_classifier(
        decisions.select("doc_id", "body", stated_cause().alias("label"))
    )
