"""Group each initial decision with its duplicates and appeals into one dispute, so that it is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import rules
from docketry.functions.text import trim
from docketry.operators.graph import find_roots
from docketry.operators.groups import lookup
from docketry.plans.citations import extract_appeal_numbers, resolve_parent_ids
from docketry.plans.extraction import with_amounts, with_province
from docketry.schema import UNDETERMINED
from docketry.sources.storage import materialize

NO_TEXT, CIRCLE = "no_text", "circle"

_OF_FIRST = ("cause", "province", "claim_amount")
_OF_FINAL = ("judgment_amount",)


def extract_decision_facts(
    decisions: DataFrame, provinces: DataFrame | None = None
) -> DataFrame:
    """Extract the fields needed to build disputes in a single pass. ``digest`` is null if a decision has no text."""
    body = F.col("body")
    facts = with_amounts(decisions).select(
        "doc_id",
        "judge_date",
        F.when(trim(body) != "", F.sha2(body, 256)).alias("digest"),
        *extract_appeal_numbers(body),
        *(trim(name).alias(name) for name in ("cause", "court")),
        "claim_amount",
        "judgment_amount",
        rules.outcome(body).alias("outcome"),
    )
    return with_province(facts, provinces).drop("court")


def deduplicate_and_link_decisions(facts: DataFrame) -> DataFrame:
    """Deduplicate materialized facts by text digest, keeping the lowest id. Add ``n_reposts``, and each decision's
    ``root_id`` and ``depth`` in the appeal chains of the deduplicated decisions."""
    by_digest = facts.dropna(subset="digest").groupBy("digest")
    duplicate_counts = by_digest.agg(
        F.min("doc_id").alias("doc_id"), (F.count("*") - 1).alias("n_reposts")
    )
    originals = materialize(facts.join(duplicate_counts.drop("digest"), "doc_id"))
    chains = find_roots(resolve_parent_ids(originals).toDF("node", "parent"))
    return originals.join(
        chains.toDF("doc_id", "parent_id", "root_id", "depth"), "doc_id"
    )


def dispute_table(originals: DataFrame) -> DataFrame:
    """Aggregate ``deduplicate_and_link_decisions`` output per dispute: initial claim, first and final outcomes.

    The final decision is the deepest appeal. Ties are broken by latest judgment date, then by highest id.
    """
    ruling_columns = ("outcome", "judge_date")
    first = F.col("first")
    final = F.col("final")
    disputes = (
        originals.dropna(subset="root_id")
        .groupBy("root_id")
        .agg(
            F.min_by(F.struct(*_OF_FIRST, *ruling_columns), "depth").alias("first"),
            F.max_by(
                F.struct("doc_id", *_OF_FINAL, *ruling_columns),
                F.struct("depth", "judge_date", "doc_id"),
            ).alias("final"),
            F.count("*").alias("n_decisions"),
            F.sum("n_reposts").alias("n_reposts"),
        )
    )
    both_determined = (first["outcome"] != UNDETERMINED) & (
        final["outcome"] != UNDETERMINED
    )
    return disputes.select(
        "root_id",
        final["doc_id"].alias("final_id"),
        "n_decisions",
        "n_reposts",
        *(first[name].alias(name) for name in _OF_FIRST),
        *(final[name].alias(name) for name in _OF_FINAL),
        first["outcome"].alias("first_outcome"),
        final["outcome"].alias("final_outcome"),
        F.when(both_determined, first["outcome"] != final["outcome"]).alias(
            "outcome_changed"
        ),
        F.datediff(final["judge_date"], first["judge_date"]).alias("span_days"),
    )


def dispute_members(facts: DataFrame, originals: DataFrame) -> DataFrame:
    """Map each decision to the ``original_id`` for its text, and to its dispute or the ``reason`` it has none."""
    reason = F.when(F.isnull("root_id"), CIRCLE).alias("reason")
    dispute_lookup = originals.select(
        "digest", F.col("doc_id").alias("original_id"), "root_id", "depth", reason
    )
    digests = facts.select("doc_id", "digest").dropna()
    missing_text = facts.where(F.isnull("digest")).select(
        "doc_id", F.lit(NO_TEXT).alias("reason")
    )
    matched = lookup(
        digests, dispute_lookup, ["digest"], "inner", sized_by=digests
    ).drop("digest")
    return matched.unionByName(missing_text, allowMissingColumns=True)
