"""PII detection using weak supervision. Texts and candidates are processed only with built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark counts all candidates
grouped by votes and shape features, giving an aggregate whose size is independent of the corpus size. From it,
expectation-maximisation estimates the labelers' reliabilities, and the resulting soft labels train a span classifier.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm import pii_labelers
from docketry.llm.label_model import (
    PRIOR_RELIABILITY,
    estimate_reliabilities,
    compute_posteriors,
)
from docketry.llm.logistic import fit_logistic
from docketry.llm.pii_labelers import (
    BASE_PATTERNS,
    COMBINED_EXTENDED_PATTERN,
    EXTENDED_PATTERNS,
    PII_KINDS,
)
from docketry.llm.rows import row_key, sanitize_text, join_sparse_results
from docketry.sources.storage import materialize

# The delimiter used to split out matches, and its substitute (matched by no pattern) in texts that already contain it.
_MARK, _STAND_IN = "\x01", "\x02"

# Prefilter: skip the search for a kind if the text lacks its required character.
_REQUIRED_CHARS = {"email": "@", "phone": "+"}

_CONTEXT_CHARS = 40

# Soft label used when all labelers abstain. The patterns are permissive, so most such candidates are false positives.
_UNSUPPORTED = 0.02


class SpanModel(NamedTuple):
    """Each labeler's estimated reliability, and the classifier's weight for each feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def _find_matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each pattern's leftmost non-overlapping matches, with their context and code point offsets.

    Spark's regex extraction does not return offsets, so the text is split into alternating gaps and matches, and the
    offsets are computed as a running sum of their lengths.
    """
    text = F.replace(sanitize_text(text_col), F.lit(_MARK), F.lit(_STAND_IN))

    def split_text(kind: str | None, pattern: str) -> Column:
        pieces = F.split(F.regexp_replace("text", pattern, f"{_MARK}$0{_MARK}"), _MARK)
        may_match = F.col("text").contains(_REQUIRED_CHARS.get(kind, ""))
        return F.struct(
            F.lit(kind).cast("string").alias("base_kind"),
            F.when(may_match, pieces).alias("pieces"),
        )

    def build_match(index: Column) -> Column:
        preceding, value, following = (
            F.col("pieces")[index + offset] for offset in (-1, 0, 1)
        )
        return F.struct(
            index.alias("place"),
            (F.length(preceding) + F.length(value)).alias("advance"),
            value.alias("value"),
            F.lower(F.right(preceding, F.lit(_CONTEXT_CHARS))).alias("before"),
            F.lower(F.left(following, F.lit(_CONTEXT_CHARS))).alias("after"),
        )

    splits = F.array(
        *(
            split_text(*search)
            for search in [*BASE_PATTERNS.items(), (None, COMBINED_EXTENDED_PATTERN)]
        )
    )
    texts = docs.select(row_key(id_col, text_col), text.alias("text"))
    matched_texts = texts.select("row_key", F.inline(splits)).where(
        F.size("pieces") > 1
    )
    match_indices = F.sequence(F.lit(1), F.size("pieces") - 2, F.lit(2))
    matches = matched_texts.select(
        "row_key", "base_kind", F.inline(F.transform(match_indices, build_match))
    )
    end = F.sum("advance").over(
        Window.partitionBy("row_key", "base_kind").orderBy("place")
    )
    with_end = matches.dropDuplicates(["row_key", "base_kind", "place"]).withColumn(
        "end", end
    )
    return with_end.withColumn("start", F.col("end") - F.length("value"))


def find_candidates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize all candidate spans with their labeler ``votes`` and shape features (``traits``), but no text."""
    extended = (
        F.when(F.col("value").rlike(rf"^(?:{pattern})\z"), kind)
        for kind, pattern in EXTENDED_PATTERNS.items()
    )
    candidates = _find_matches(docs, id_col, text_col).withColumn(
        "kind", F.coalesce("base_kind", *extended)
    )
    validated = candidates.withColumn(
        "valid", pii_labelers.is_valid_match(F.col("kind"), F.col("value"))
    )
    votes = F.array(*pii_labelers.build_labelers().values()).alias("votes")
    shape_features = F.array(*pii_labelers.build_shape_features().values()).alias(
        "traits"
    )
    return materialize(
        validated.select(
            "row_key", "kind", "start", "end", "valid", votes, shape_features
        )
    )


def _build_features() -> dict[str, Column]:
    votes = {
        name: F.col("votes")[index]
        for index, name in enumerate(pii_labelers.build_labelers())
    }
    shape_features = {
        name: F.col("traits")[index]
        for index, name in enumerate(pii_labelers.build_shape_features())
    }
    kinds = {f"is_{kind}": F.col("kind") == kind for kind in PII_KINDS}
    all_abstained = F.size(F.array_remove("votes", 0)) == 0
    features = {
        "intercept": F.lit(1),
        "no_votes": all_abstained,
        **kinds,
        **shape_features,
        **votes,
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Train the span classifier on all candidates, without manual labels.

    A labeler that abstains on every candidate keeps its prior reliability and the corresponding weight, so its votes
    still count on other documents.
    """
    features = _build_features()
    labelers = list(pii_labelers.build_labelers())
    pattern_counts = candidates.groupBy(
        *(feature.alias(name) for name, feature in features.items())
    ).count()
    table = np.array(sorted(pattern_counts.collect()), float).reshape(
        -1, len(features) + 1
    )
    values, counts = table[:, :-1], table[:, -1]
    votes = values[:, -len(labelers) :]
    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = np.where(
        votes.any(axis=1), compute_posteriors(votes, reliabilities), _UNSUPPORTED
    )
    prior_by_feature = dict.fromkeys(labelers, PRIOR_RELIABILITY) | {
        "no_votes": _UNSUPPORTED
    }
    prior = np.array([prior_by_feature.get(name, 0.5) for name in features])
    weights = fit_logistic(values, soft_labels, counts, np.log(prior / (1 - prior)))
    return SpanModel(
        dict(zip(labelers, reliabilities.tolist())),
        dict(zip(features, weights.tolist())),
    )


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii``, an array of each text's spans: ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Offsets are zero-based, end-exclusive code point positions. Spans are ordered by kind as in ``PII_KINDS``, then by
    start. Base spans (e-mail addresses, IP addresses, card numbers and international phone numbers) are kept if and
    only if they pass validation. The classifier, trained on ``docs`` unless a ``model`` is given, adds spans of the
    extended kinds that score at least ``min_probability`` and are not contained in a base span.

    Null or empty texts have no spans. Texts of any length are searched in full, in linear time. Duplicate rows get the
    same spans and count once in training; rows that share only an ID are searched separately. An empty table returns no
    rows. An existing ``pii`` column is replaced. Texts without a span are rarely shuffled.
    """
    candidates = find_candidates(docs, id_col, text_col)
    weights = (model or train_span_model(candidates)).weights
    logit = sum(weights[name] * feature for name, feature in _build_features().items())
    scored = candidates.withColumns(
        {"probability": 1 / (1 + F.exp(-logit)), "base": F.col("valid").isNotNull()}
    )
    accepted = scored.where(
        F.coalesce("valid", F.col("probability") >= min_probability)
    )

    max_base_end = F.max(F.when(F.col("base"), F.col("end"))).over(
        Window.partitionBy("row_key").orderBy("start")
    )
    spans = accepted.withColumn("reach", max_base_end).where(
        "base OR reach IS NULL OR reach < end"
    )
    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    ordered = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(PII_KINDS), F.col("kind")), span)
        )
    )["span"]
    per_row = spans.groupBy("row_key").agg(ordered.alias("pii"))
    return join_sparse_results(
        docs, row_key(id_col, text_col), per_row, pii=F.coalesce("pii", F.array())
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span in the output of ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the placeholder of the earliest span, or the longest on a tie. Texts without
    spans, including nulls, are unchanged. Offsets in ``pii`` still refer to the original text. No shuffle is needed.
    """
    text = sanitize_text(text_col)

    def build_redacted_piece(prev_end: Column, span: Column) -> Column:
        gap = F.substring(
            text, (prev_end + 1).cast("int"), (span.start - prev_end).cast("int")
        )
        return F.when(
            span.start >= prev_end,
            F.concat(gap, F.lit("["), F.upper(span.kind), F.lit("]")),
        )

    def build_sort_key(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            (-span.end).alias("longest_first"),
            span.kind.alias("kind"),
        )

    # With starts and ends sorted independently, the text to keep lies exactly between one end and the next start.
    spans = F.sort_array(F.transform("pii", build_sort_key))
    ends = F.sort_array(F.col("pii")["end"])
    pieces = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("bigint")), spans, build_redacted_piece
    )
    redacted = F.concat(
        F.array_join(pieces, ""), F.substr(text, (F.array_max(ends) + 1).cast("int"))
    )
    return docs.withColumn(
        text_col, F.when(F.size("pii") > 0, redacted).otherwise(F.col(text_col))
    )
