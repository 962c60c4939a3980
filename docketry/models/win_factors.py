"""Estimates of how each case feature affects the odds of winning, controlling for the others."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.cells import win_score
from docketry.functions.text import trim
from docketry.plans.cases import latest_exports
from docketry.schema import LAWYER, YES

# Maps each feature column to the value that is encoded as 1.
BINARY_FEATURES = {
    "defendant_absent": YES,
    "term_efficacy": YES,
    "plaintiff_agent": LAWYER,
    "public_notice": YES,
}

_RESULT_SCHEMA = pa.schema(
    [("factor", pa.string()), ("odds_ratio", pa.float64()), ("n_cases", pa.int64())]
)


def _fit_logistic_regression(
    design: np.ndarray, n_cases: np.ndarray, n_won: np.ndarray
) -> np.ndarray:
    """Minimize total log loss plus half the squared L2 norm (excluding the intercept) using damped Newton steps."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        win_prob = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (n_cases * win_prob - n_won) + penalty @ coefficients
        step = np.linalg.solve(
            (design.T * (n_cases * win_prob * (1 - win_prob))) @ design + penalty,
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < 1e-12:
            break
    return coefficients


def estimate_win_odds_ratios(cases: DataFrame) -> DataFrame:
    """Estimate the odds ratio of a full or partial win for each of the ``BINARY_FEATURES``.

    Fits a logistic regression on the latest exports. Spark counts cases and wins for each of the 16 combinations of
    the four features. These counts are sufficient statistics, so the case table is scanned once instead of once per
    iteration. The result is empty unless the data contains both wins and losses.
    """
    indicators = (
        (trim(name) == value).cast("int").alias(name)
        for name, value in BINARY_FEATURES.items()
    )
    latest_df = latest_exports(
        cases, *indicators, (win_score(F.col("outcome")) > 0).alias("won")
    )
    combinations = (
        latest_df.groupBy(*BINARY_FEATURES)
        .agg(F.count("won"), F.count_if("won"))
        .collect()
    )

    counts = np.array(combinations, dtype=float).reshape(-1, len(BINARY_FEATURES) + 2)
    design = np.insert(counts[:, :-2], 0, 1.0, axis=1)
    n_cases = counts[:, -2]
    n_won = counts[:, -1]
    result = _RESULT_SCHEMA.empty_table()
    if 0 < n_won.sum() < n_cases.sum():
        odds_ratios = np.exp(_fit_logistic_regression(design, n_cases, n_won))
        result = pa.table(
            [
                ["intercept", *BINARY_FEATURES],
                odds_ratios,
                (design.T @ n_cases).astype("int64"),
            ],
            schema=_RESULT_SCHEMA,
        )
    return cases.sparkSession.createDataFrame(result)
