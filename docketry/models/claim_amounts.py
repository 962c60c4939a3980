"""Main claim amount prediction, for decisions where the first-amount rule picks fees or interest.

Every amount in the text is a candidate, with features drawn from its context. A classifier scores the candidates and
the highest-scoring one is selected, so the prediction is always an amount stated in the decision.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.amounts import AMOUNT_WITH_UNIT_PATTERN, parse_amount_with_unit
from docketry.functions.rules import CLAIM_WINDOWS
from docketry.functions.text import character_ngrams, contains_any
from docketry.models.common import Fitted, training_rows, with_held_out
from docketry.plans.review import AMOUNT_TOLERANCE, latest_labels
from docketry.sources.storage import materialize, materialize_with_metrics

# Context window size before and after an amount, in code points.
_BEFORE, _AFTER = 14, 6


def _extract_candidates(decisions: DataFrame) -> DataFrame:
    """Return one row per amount in ``body``, with its index (``place``), ``amount`` and feature tokens (``clues``).

    A text with no amounts produces one row with null ``place`` and ``amount`` and empty ``clues``.
    """
    segments = F.col("stretches")
    passthrough_cols = [name for name in decisions.columns if name != "body"]

    def build_candidate(amount_text: Column, index: Column) -> Column:
        return F.struct(
            index.alias("place"),
            amount_text.alias("written"),
            contains_any(
                F.substring_index(segments[index], "。", -1), CLAIM_WINDOWS
            ).alias("in_claim"),
            F.right(segments[index], F.lit(_BEFORE)).alias("before"),
            F.left(segments[index + 1], F.lit(_AFTER)).alias("after"),
        )

    amount_texts = F.regexp_extract_all("body", F.lit(AMOUNT_WITH_UNIT_PATTERN), 0)
    segmented_df = decisions.withColumn(
        "stretches", F.split("body", AMOUNT_WITH_UNIT_PATTERN)
    )
    features = F.array(
        F.concat(F.lit("place "), F.least("place", F.lit(5))),
        F.concat(F.lit("in claim "), "in_claim"),
        F.concat(F.lit("unit "), F.col("written").contains("万")),
        *(
            F.concat(F.lit("then "), F.left("after", F.lit(length)))
            for length in range(1, _AFTER + 1)
        ),
    )
    return segmented_df.select(
        *passthrough_cols, F.inline_outer(F.transform(amount_texts, build_candidate))
    ).select(
        *passthrough_cols,
        "place",
        parse_amount_with_unit(F.col("written")).alias("amount"),
        F.when(F.col("written").isNull(), F.array())
        .otherwise(F.concat(features, character_ngrams("before", 2)))
        .alias("clues"),
    )


def _train(train_df: DataFrame) -> PipelineModel | None:
    is_claim = (F.abs(F.col("amount") - F.col("label")) <= AMOUNT_TOLERANCE).cast(
        "double"
    )
    examples, metrics = materialize_with_metrics(
        _extract_candidates(train_df)
        .where(F.col("place").isNotNull())
        .select("clues", is_claim.alias("is_claim")),
        both_kinds=F.min("is_claim") < F.max("is_claim"),
    )
    if not metrics["both_kinds"]:
        return None
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=2**15, binary=True
    )
    return Pipeline(
        stages=[hasher, NaiveBayes(labelCol="is_claim", smoothing=0.1)]
    ).fit(examples)


def predict_claims(model: PipelineModel | None, decisions: DataFrame) -> DataFrame:
    """Return each decision's ``predicted`` main claim, or null if its text has no amount.

    Falls back to the first amount if ``model`` is None.
    """
    candidates = _extract_candidates(decisions.select("doc_id", "body"))
    log_odds = F.lit(0.0)
    if model is not None:
        candidates = model.transform(candidates).withColumn(
            "scores", vector_to_array(F.col("rawPrediction"))
        )
        log_odds = F.col("scores")[1] - F.col("scores")[0]
    return candidates.groupBy("doc_id").agg(
        F.max_by("amount", F.struct(log_odds, -F.col("place"))).alias("predicted")
    )


def fit_claim_amounts(decisions: DataFrame, reviews: DataFrame) -> Fitted:
    """Train on manually labelled claim amounts and predict the claim for every decision."""
    labels = materialize(latest_labels(reviews, "claim_amount"))
    model = _train(
        training_rows(
            with_held_out(decisions.select("doc_id", "body").join(labels, "doc_id"))
        )
    )
    predictions = with_held_out(
        predict_claims(model, decisions).join(labels, "doc_id", "left")
    )
    accuracy = F.abs(F.col("predicted") - F.col("label")) <= AMOUNT_TOLERANCE
    return Fitted(
        model,
        predictions.select("doc_id", "label", "held_out", "predicted"),
        {"accuracy": accuracy},
    )
