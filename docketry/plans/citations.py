"""Appeal and citation links between decisions, derived from the case numbers in their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import rules
from docketry.functions.case_numbers import (
    extract_appealed_case_number,
    extract_distinct_case_numbers,
    extract_first_case_number,
    with_wide_brackets,
)
from docketry.functions.cells import win_score
from docketry.functions.text import empty_to_null, trim
from docketry.operators.graph import find_roots, page_rank
from docketry.operators.groups import (
    block_filter_pushdown,
    first_per_key,
    lookup,
    top_per_key,
)
from docketry.schema import BLANK_CATEGORY
from docketry.sources.storage import materialize


def extract_appeal_numbers(body: Column) -> tuple[Column, Column]:
    """Extract a decision's ``own`` and ``appealed`` case numbers, each normalized, or null if absent."""
    own_number = empty_to_null(extract_first_case_number(body))
    appealed_number = extract_appealed_case_number(body)
    return with_wide_brackets(own_number).alias("own"), with_wide_brackets(
        appealed_number
    ).alias("appealed")


def resolve_parent_ids(case_numbers: DataFrame) -> DataFrame:
    """Resolve each decision's ``parent_id``: the id of the decision it appeals, or null.

    Expects materialized ``extract_appeal_numbers`` output. If several decisions have the appealed number, the
    parent is the one with the lowest id, excluding the decision itself.
    """
    lowest_two_ids = top_per_key(
        case_numbers.select("own", "doc_id").dropna(), ["own"], ["doc_id"], 2, "place"
    )
    candidates = lowest_two_ids.groupBy(F.col("own").alias("appealed")).agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("second")
    )
    parent = F.coalesce(F.nullif("least", "doc_id"), F.nullif("second", "doc_id"))
    is_appeal = F.col("appealed").isNotNull()
    appeals = case_numbers.where(is_appeal)
    parents = lookup(appeals, candidates, ["appealed"], sized_by=appeals).select(
        "doc_id", parent.alias("parent_id")
    )
    return parents.unionByName(
        case_numbers.where(~is_appeal).select("doc_id"), allowMissingColumns=True
    )


def appeal_chains(decisions: DataFrame) -> DataFrame:
    """Return each decision's ``parent_id``, plus its ``root_id`` and ``depth`` (null if the chain reaches a cycle)."""
    case_numbers = materialize(
        decisions.select("doc_id", *extract_appeal_numbers(F.col("body")))
    )
    nodes = resolve_parent_ids(case_numbers).toDF("node", "parent")
    return find_roots(nodes).toDF("doc_id", "parent_id", "root_id", "depth")


def appeal_rates(decisions: DataFrame) -> DataFrame:
    """Count, per court, the decisions that were appealed and those whose outcome changed on appeal.

    Decisions are deduplicated by their own case number, keeping the lowest id. A decision counts as changed if any
    appeal had a different outcome. Outcomes are compared only when the rules determine both.
    """
    body, own_number = F.col("body"), F.col("own")
    extracted = decisions.select(
        F.coalesce(
            with_wide_brackets(empty_to_null(extract_first_case_number(body))),
            F.col("doc_id").cast("string"),
        ).alias("own"),
        with_wide_brackets(extract_appealed_case_number(body)).alias("appealed"),
        F.coalesce(empty_to_null(trim("court")), F.lit(BLANK_CATEGORY)).alias("court"),
        win_score(rules.outcome(body)).alias("score"),
        "doc_id",
    )
    deduplicated = materialize(first_per_key(extracted, ["own"], ["doc_id"]))
    appeals = deduplicated.where(F.col("appealed") != own_number).groupBy(
        F.col("appealed").alias("own")
    )
    appeal_stats = appeals.agg(
        F.count("*").alias("n_appeals"),
        F.min("score").alias("worst"),
        F.max("score").alias("best"),
    )
    outcome_changed = (F.col("worst") != F.col("score")) | (
        F.col("best") != F.col("score")
    )
    court_stats = (
        deduplicated.join(appeal_stats, "own", "left")
        .groupBy("court")
        .agg(
            F.count("*").alias("n_decisions"),
            F.count("n_appeals").alias("n_appealed"),
            F.count(outcome_changed).alias("n_compared"),
            F.count_if(outcome_changed).alias("n_changed"),
        )
    )
    return court_stats.withColumn(
        "changed_share", F.try_divide("n_changed", "n_compared")
    )


def citation_rank(decisions: DataFrame) -> DataFrame:
    """Compute each case number's PageRank ``score`` and the number of cases citing it.

    The first case number in a text is treated as citing all the others in that text.
    """
    case_numbers = block_filter_pushdown(
        decisions.select(extract_distinct_case_numbers(F.col("body")).alias("numbers"))
    )
    mentions = materialize(
        case_numbers.select(
            F.get("numbers", 0).alias("source"), F.explode("numbers").alias("target")
        ).distinct()
    )
    is_citation = F.col("source") != F.col("target")
    nodes = mentions.groupBy(F.col("target").alias("node")).agg(
        F.count_if(is_citation).alias("n_citing")
    )
    return page_rank(nodes, mentions.where(is_citation)).withColumnRenamed(
        "node", "case_no"
    )
