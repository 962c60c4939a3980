"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but the last only
filter rows, leaving values and columns unchanged. Every stage processes texts of any length without truncation and
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from docketry.llm import byte_bpe, decontamination, jaccard_join, language_id
from docketry.llm.exact_dedup import DigestIndex
from docketry.llm.queries import load, token_digests
from docketry.sources.storage import Scratch, materialize, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the documents and drop texts that are null, have no letters or match no language.

    Texts that mix several known languages are kept.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs), mixed=True
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID.

    Null and empty texts are treated as duplicates of each other.
    """
    return DigestIndex(spark, scratch_path(spark, "digests")).keep_new(
        docs, "documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster.

    Null texts and texts with no words form a single cluster.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.find_near_duplicates(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_leaks(
        docs, decontamination.find_leaks(docs, load(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token IDs, with digests of the IDs and of the decoded text.

    A null or empty text produces a row with no tokens.
    """
    return byte_bpe.round_trip(docs).select(
        "doc_id", "n_tokens", *token_digests(), "packed_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    *filter_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
