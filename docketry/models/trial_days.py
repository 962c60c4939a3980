"""Trial duration prediction, for cases whose text contains no dates.

Case features affect duration multiplicatively rather than additively, so the model is a ridge regression on log
duration. Its estimate is close to the median of similar cases, and unseen courts and causes contribute nothing to it.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.cells import to_days, to_money
from docketry.functions.text import trim
from docketry.models.common import Fitted, training_rows
from docketry.plans.cases import latest_exports
from docketry.sources.storage import materialize

# Rows exported on or after this date are held out, so the model is evaluated on cases newer than its training data.
HOLD_OUT_FROM = date(2026, 9, 10)

_CATEGORICAL_COLUMNS = (
    "cause",
    "court",
    "province",
    "outcome",
    "defendant_absent",
    "plaintiff_agent",
    "public_notice",
)


def _with_features(cases: DataFrame) -> DataFrame:
    """Add ``traits``, the model's feature tokens, such as "public_notice=是"."""
    features = {name: trim(name) for name in _CATEGORICAL_COLUMNS} | {
        "court_level": F.regexp_extract("court", "最高|高级|中级", 0),
        "procedure": F.regexp_extract("case_no", r"(\p{IsHan})[0-9]+号", 1),
        "claim_size": F.floor(F.log10(to_money(F.col("claim_amount")))),
    }
    return cases.withColumn(
        "traits",
        F.array(
            *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
        ),
    )


def _predict(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    if model is None:
        return features_df.withColumn("predicted_days", F.lit(None).cast("double"))
    return model.transform(features_df).withColumn(
        "predicted_days", F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 1)
    )


def predict_trial_days(model: PipelineModel | None, cases: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to rows of the case table. The value is null if ``model`` is None."""
    return _predict(model, _with_features(cases)).select(
        *cases.columns, "predicted_days"
    )


def fit_trial_days(cases: DataFrame, hold_out_from: date = HOLD_OUT_FROM) -> Fitted:
    """Train on the latest exports with a known trial duration and predict the duration for every source file."""
    label = F.col("label")
    output_cols = ("source_file", "label", "held_out")
    latest_df = latest_exports(
        cases,
        *_CATEGORICAL_COLUMNS,
        "case_no",
        "claim_amount",
        to_days(F.col("trial_days")).alias("label"),
    )
    split_df = latest_df.withColumn(
        "held_out", label.isNotNull() & (F.to_date("exported_at") >= hold_out_from)
    )
    features_df = materialize(_with_features(split_df).select(*output_cols, "traits"))
    examples = training_rows(features_df).withColumn("log_days", F.log1p(label))
    model = None
    if n_examples := examples.count():
        hasher = HashingTF(inputCol="traits", outputCol="features", numFeatures=2**15)
        # The L2 penalty carries the weight of ten rows, which shrinks the estimates for courts with few cases.
        ridge = LinearRegression(
            labelCol="log_days",
            regParam=10 / n_examples,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        model = Pipeline(stages=[hasher, ridge]).fit(examples)
    predictions = _predict(model, features_df).select(*output_cols, "predicted_days")
    return Fitted(
        model,
        predictions,
        {"mean_absolute_error": F.abs(F.col("predicted_days") - label)},
    )
