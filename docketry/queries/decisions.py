"""Queries on decision texts: search, per-field extraction, target term analysis, appeals and citations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import amounts, rules
from docketry.functions.case_numbers import extract_first_case_number
from docketry.jobs.common import run_concurrently
from docketry.jobs.parse import build_dispute_table, extract_decision_fields
from docketry.jobs.search import (
    build_search_index,
    extend_search_index,
    search_keywords,
)
from docketry.plans import citations, extraction, search, study
from docketry.sources.storage import Scratch, scratch_path, write_table
from docketry.sources.tables import load, table_path

# The predefined index is built from decisions published before this date; the rest are added incrementally.
INDEX_BUILT_ON = date(2026, 1, 1)


def _load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "decision_texts")


def _amount_with_keyword(
    decisions: DataFrame, amount_col: str, windows: dict[str, int]
) -> DataFrame:
    extracted = decisions.select(
        "doc_id",
        amounts.amount_after_keyword(F.col("body"), windows).alias(amount_col),
        amounts.keyword_before_amount(F.col("body"), windows).alias("keyword"),
    )
    return extracted.withColumn("amount_text", amounts.amount_text(F.col(amount_col)))


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter decisions by the default search's keyword, case type, document type and date range."""
    return search.find(_load_decisions(spark, data_dir)).select(
        "doc_id", "court", "cause", "judge_date"
    )


def search_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions that contain the target term, with its first position and occurrence count."""
    return search.keyword_hits(_load_decisions(spark, data_dir))


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions in the full corpus that match each crawl's saved search."""
    return search.saved_search_hits(
        load(spark, data_dir, "crawl_runs"), _load_decisions(spark, data_dir)
    )


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and extend a search index, then query all crawl keywords and place names over the default date range."""
    decisions_path = table_path(data_dir, "decision_texts")
    crawls = load(spark, data_dir, "crawl_runs")
    index_path, keywords_path, hits_path = map(
        Scratch(spark).path, ("index", "keywords", "hits")
    )
    run_concurrently(
        spark,
        lambda: build_search_index(
            spark, decisions_path, index_path, published_before=INDEX_BUILT_ON
        ),
        lambda: write_table(
            crawls[["keyword"]].union(load(spark, data_dir, "place_names")[["place"]]),
            keywords_path,
        ),
    )
    extend_search_index(
        spark, decisions_path, index_path, published_from=INDEX_BUILT_ON
    )
    date_range = {
        "date_start": search.DEFAULT_SEARCH.date_start,
        "date_end": search.DEFAULT_SEARCH.date_end,
    }
    return search_keywords(
        spark, index_path, hits_path, keyword_table=keywords_path, **date_range
    ).rows


def first_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first positive monetary amount and the number of amounts in each decision."""
    body = F.col("body")
    return _load_decisions(spark, data_dir).select(
        "doc_id",
        amounts.first_amount(body).alias("first_amount"),
        amounts.count_amounts(body).alias("n_amounts"),
    )


def extract_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the claimed amount and its matching keyword from each decision."""
    return _amount_with_keyword(
        _load_decisions(spark, data_dir), "claim_amount", rules.CLAIM_WINDOWS
    )


def extract_judgment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the awarded amount and its matching keyword from each decision."""
    return _amount_with_keyword(
        _load_decisions(spark, data_dir), "judgment_amount", rules.JUDGMENT_WINDOWS
    )


def extract_support_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the awarded amount to the claimed amount for each decision."""
    return extraction.with_amounts(_load_decisions(spark, data_dir)).select(
        "doc_id", "support_rate", "rate_text"
    )


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each decision with its outcome and the number of the matching rule."""
    rule_matches = _load_decisions(spark, data_dir).withColumn(
        "rule_no", rules.outcome_rule_no(F.col("body"))
    )
    return rule_matches.select(
        "doc_id", rules.outcome_of_rule(F.col("rule_no")).alias("outcome"), "rule_no"
    )


def extract_trial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from filing to judgment, using the dates in each decision's text."""
    return _load_decisions(spark, data_dir).select(
        "doc_id", rules.trial_days(F.col("body")).alias("trial_days")
    )


def procedure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract defendant absence, plaintiff representation and service by public notice from each decision."""
    body = F.col("body")
    return _load_decisions(spark, data_dir).select(
        "doc_id",
        rules.defendant_absent(body).alias("defendant_absent"),
        rules.plaintiff_agent(body).alias("plaintiff_agent"),
        rules.public_notice(body).alias("public_notice"),
    )


def term_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each decision upholds the target term, based on the passage around its first mention."""
    return extraction.with_term_verdict(_load_decisions(spark, data_dir)).select(
        "doc_id", "passage", "term_efficacy"
    )


def extract_case_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first case number from each decision's text."""
    return _load_decisions(spark, data_dir).select(
        "doc_id", extract_first_case_number(F.col("body")).alias("case_no")
    )


def claim_snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start of each decision's claim section as evidence for manual review."""
    return _load_decisions(spark, data_dir).select(
        "doc_id", rules.extract_claim_snippet(F.col("body")).alias("raw_amount_snippet")
    )


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each decision's province from its court name."""
    courts = _load_decisions(spark, data_dir).select("doc_id", "court")
    return extraction.with_province(courts, load(spark, data_dir, "provinces")).select(
        "doc_id", "province"
    )


def decision_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job on plain-text decisions and return the 13 typed fields for each."""
    decisions_path = table_path(data_dir, "decision_texts")
    provinces_path = table_path(data_dir, "provinces")
    return extract_decision_fields(
        spark, decisions_path, scratch_path(spark, "fields"), provinces=provinces_path
    ).rows


def term_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every mention of the target term, with its passage and stance."""
    return study.concordance(_load_decisions(spark, data_dir))


def term_efficacy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions that mention the target term and that uphold it, by year and province."""
    return study.efficacy_trend(
        _load_decisions(spark, data_dir), load(spark, data_dir, "provinces")
    )


def term_outcome_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes of the default search's hits by cause and whether the target term was upheld."""
    return study.outcome_study(_load_decisions(spark, data_dir))


def appeal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each decision's appeal chain back to the earliest decision in its dispute."""
    return citations.appeal_chains(_load_decisions(spark, data_dir))


def dispute_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate decisions, reposts and appeals into one row per dispute, with its first and final outcomes."""
    decisions_path = table_path(data_dir, "decision_texts")
    provinces_path = table_path(data_dir, "provinces")
    return build_dispute_table(
        spark, decisions_path, scratch_path(spark, "disputes"), provinces=provinces_path
    ).rows


def appeal_rates_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each court's decisions were appealed and how often an appeal changed the outcome."""
    return citations.appeal_rates(_load_decisions(spark, data_dir))


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cases by the weight of the decisions that cite them."""
    return citations.citation_rank(_load_decisions(spark, data_dir))
