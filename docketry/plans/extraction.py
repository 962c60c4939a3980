"""Extract a decision's 13 fields from its plain-text ``body`` column. None of these transformations shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import rules
from docketry.functions.amounts import amount_text, rate_text
from docketry.functions.case_numbers import extract_first_case_number
from docketry.functions.text import empty_to_null, null_to_empty, trim
from docketry.operators.dictionary import first_matching_term, with_best_term
from docketry.schema import FIELDS, TARGET_TERM


def with_province(df: DataFrame, provinces: DataFrame | None = None) -> DataFrame:
    """Add ``province``: the first dictionary entry found in ``court``, or '' if none matches."""
    if provinces is None:
        df = df.withColumn(
            "province", first_matching_term(F.col("court"), rules.PROVINCES)
        )
    else:
        df = with_best_term(
            df,
            "court",
            provinces.select("priority", F.col("province").alias("term")),
            "province",
        )
    return df.withColumn("province", null_to_empty("province"))


def with_support_rate(df: DataFrame) -> DataFrame:
    """Add the ratio of judgment amount to claim amount, to two decimals, as ``rate_text`` and ``support_rate``."""
    formatted = df.withColumn(
        "rate_text", rate_text(F.col("judgment_amount"), F.col("claim_amount"))
    )
    return formatted.withColumn(
        "support_rate", empty_to_null("rate_text").try_cast("double")
    )


def with_amounts(decisions: DataFrame) -> DataFrame:
    """Add the claim and judgment amounts, and their ratio from ``with_support_rate``."""
    body = F.col("body")
    amounts = {
        "claim_amount": rules.claim_amount(body),
        "judgment_amount": rules.judgment_amount(body),
    }
    return with_support_rate(decisions.withColumns(amounts))


def with_term_verdict(decisions: DataFrame, term: str = TARGET_TERM) -> DataFrame:
    """Add the ``passage`` around the term's first mention, and ``term_efficacy``: whether it upholds the term."""
    passages = decisions.withColumn(
        "passage", rules.extract_term_passage(F.col("body"), term)
    )
    return passages.withColumn("term_efficacy", rules.term_efficacy(F.col("passage")))


def with_rule_fields(decisions: DataFrame, term: str = TARGET_TERM) -> DataFrame:
    """Add the nine typed fields that are extracted from the text alone."""
    body = F.col("body")
    return with_term_verdict(with_amounts(decisions), term).withColumns(
        {
            "outcome": rules.outcome(body),
            "trial_days": rules.trial_days(body),
            "defendant_absent": rules.defendant_absent(body),
            "plaintiff_agent": rules.plaintiff_agent(body),
            "public_notice": rules.public_notice(body),
        }
    )


def with_numbers_as_text(fields: DataFrame) -> DataFrame:
    """Format the numeric fields from ``with_rule_fields`` as case table strings, using '' for unknown values."""
    return fields.withColumns(
        {
            "claim_amount": amount_text(F.col("claim_amount")),
            "judgment_amount": amount_text(F.col("judgment_amount")),
            "support_rate": F.col("rate_text"),
            "trial_days": null_to_empty(F.col("trial_days").cast("string")),
        }
    )


def decision_fields(
    decisions: DataFrame, provinces: DataFrame | None = None, term: str = TARGET_TERM
) -> DataFrame:
    """Return ``doc_id`` and the 13 typed fields of each decision. Unknown numbers are null and unknown names are ''."""
    trimmed = decisions.select(
        "doc_id", "body", trim("cause").alias("cause"), trim("court").alias("court")
    )
    fields = (
        with_rule_fields(trimmed, term)
        .withColumn("case_no", extract_first_case_number(F.col("body")))
        .drop("body")
    )
    return with_province(fields, provinces).select("doc_id", *FIELDS)
