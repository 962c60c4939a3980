"""Dictionary term matching that avoids a cross join between texts and terms."""

from collections.abc import Callable, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import character_ngrams, first_matching_rule
from docketry.operators.bloom import apply_bloom_filter
from docketry.operators.groups import first_per_key, lookup
from docketry.session import limit
from docketry.sources.storage import materialize, materialize_with_metrics


def first_matching_term(text: Column, terms: Sequence[str]) -> Column:
    """Return the first term in a short list of literals that occurs in the text, by list order, or null."""
    return first_matching_rule([(text.contains(term), term) for term in terms]).cast(
        "string"
    )


def _collect_terms_if_small(terms: DataFrame) -> list[str] | None:
    max_terms = limit(terms.sparkSession, "spark.docketry.maxInlineTerms")
    collected_terms = [row.term for row in terms.limit(max_terms + 1).collect()]
    return collected_terms if len(collected_terms) <= max_terms else None


def _build_inline_matcher(terms: Sequence[str]) -> Callable[[Column], Column]:
    def match_terms(text: Column) -> Column:
        matched_terms = F.filter(
            F.lit(list(terms)).cast("array<string>"), lambda term: text.contains(term)
        )
        return F.transform(
            matched_terms,
            lambda term: F.struct(
                term.alias("term"), F.instr(text, term).alias("first_at")
            ),
        )

    return match_terms


def _build_aho_corasick_matcher(terms: DataFrame) -> Callable[[Column], Column]:
    """Build a single-pass Aho-Corasick matcher. The caller must check that the terms are small enough to broadcast."""
    unique_terms = set(terms.toArrow()["term"].to_pylist())
    automaton = ahocorasick.Automaton()
    empty_term_match = dict.fromkeys(unique_terms & {""}, 1)
    for term in unique_terms - {""}:
        automaton.add_word(term, term)
    automaton.make_automaton()
    broadcast_automaton = terms.sparkSession.sparkContext.broadcast(automaton)

    def find_first_positions(text: str) -> list[dict]:
        positions = dict(empty_term_match)
        for end_index, term in broadcast_automaton.value.iter(text):
            positions.setdefault(term, end_index - len(term) + 2)
        return [
            {"term": term, "first_at": position} for term, position in positions.items()
        ]

    @F.arrow_udf("array<struct<term: string, first_at: int>>")
    def match_terms(texts: pa.Array) -> pa.Array:
        matches = [
            None if text is None else find_first_positions(text)
            for text in texts.to_pylist()
        ]
        return pa.array(
            matches,
            pa.list_(pa.struct([("term", pa.string()), ("first_at", pa.int32())])),
        )

    return match_terms


class TermFinder:
    """Searches texts for the distinct literal terms in the ``term`` column. The empty term matches every text.

    Small term lists are inlined in the query plan, and dictionaries within the size limit are broadcast as an
    automaton. For larger dictionaries, and for ``short_texts`` such as names, each text is exploded into n-grams of the
    terms' lengths. A Bloom filter drops nearly all of them before the shuffle, so the join to the terms receives
    roughly one row per match.
    """

    def __init__(self, terms: DataFrame, short_texts: bool = False):
        inline_terms = _collect_terms_if_small(terms)
        self._search = (
            None if inline_terms is None else _build_inline_matcher(inline_terms)
        )
        if inline_terms is None:
            length = F.length("term")
            self._terms, metrics = materialize_with_metrics(
                terms.select("term"),
                each=F.collect_set(length),
                total=F.sum(length),
                n_terms=F.count("*"),
            )
            self._lengths = metrics["each"]
            self._n_terms = metrics["n_terms"]
            if not short_texts and metrics["total"] <= limit(
                terms.sparkSession, "spark.docketry.maxBroadcastChars"
            ):
                self._search = _build_aho_corasick_matcher(self._terms)

    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per input row and matching term, replacing ``text_col`` with ``term`` and ``first_at``.

        ``first_at`` is the term's first position in the text. The other columns must uniquely identify each input row.
        """
        key_cols = [name for name in df.columns if name != text_col]
        if self._search is not None:
            return df.select(*key_cols, F.inline(self._search(F.col(text_col))))

        empty_ngram = F.array(F.left(text_col, F.lit(0)))
        ngrams_by_length = F.array(
            *(
                character_ngrams(text_col, length) if length else empty_ngram
                for length in self._lengths
            )
        )
        ngrams = df.select(*key_cols, F.explode(ngrams_by_length).alias("_grams"))
        substrings = ngrams.select(
            *key_cols, F.posexplode("_grams").alias("_offset", "term")
        )
        candidates = apply_bloom_filter(
            substrings, self._terms, F.xxhash64("term"), self._n_terms
        )
        matches = lookup(candidates, self._terms, ["term"], "left_semi")
        return matches.groupBy(*key_cols, "term").agg(
            (F.min("_offset") + 1).alias("first_at")
        )


def find_best_matches(df: DataFrame, text_col: str, dictionary: DataFrame) -> DataFrame:
    """Return the matching entry with the lowest ``priority`` for each distinct text that contains a ``term``."""
    entries = first_per_key(dictionary, ["term"], ["priority"])
    distinct_texts = df.select(text_col, F.col(text_col).alias("_text")).distinct()
    matches = TermFinder(entries, short_texts=True).find(distinct_texts, "_text")
    return first_per_key(
        lookup(matches.drop("first_at"), entries, ["term"], "inner"),
        [text_col],
        ["priority"],
    )


def with_best_term(
    df: DataFrame, text_col: str, dictionary: DataFrame, output_col: str
) -> DataFrame:
    """Add the ``term`` with the lowest ``priority`` that occurs in each row's text, or null."""
    inline_terms = _collect_terms_if_small(dictionary.orderBy("priority"))
    if inline_terms is not None:
        return df.withColumn(
            output_col, first_matching_term(F.col(text_col), inline_terms)
        )
    df = materialize(df)
    best_matches = find_best_matches(df, text_col, dictionary).select(
        text_col, F.col("term").alias(output_col)
    )
    return lookup(df, best_matches, [text_col], sized_by=df)


def with_membership(
    df: DataFrame, text_col: str, dictionary: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag for whether each row's text exactly matches a dictionary ``term``. The text must not be null."""
    inline_terms = _collect_terms_if_small(dictionary)
    if inline_terms is not None:
        return df.withColumn(output_col, F.col(text_col).isin(inline_terms))
    terms = dictionary.select(
        F.col("term").alias(text_col), F.lit(True).alias(output_col)
    ).distinct()
    return lookup(df, terms, [text_col]).fillna(False, [output_col])
