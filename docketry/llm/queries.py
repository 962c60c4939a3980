"""Predefined queries. Each applies one operator, with its default parameters, to entire tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import (
    byte_bpe,
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    ppm,
    substring_dedup,
    toxicity,
)
from docketry.llm.event_scores import score_texts
from docketry.llm.exact_dedup import DigestIndex
from docketry.llm.pii import find_personal_data
from docketry.llm.pii_labelers import BASE_PATTERNS
from docketry.llm.prefix_trie import build_prefix_trie, with_last_turns
from docketry.llm.sharding import assign_shards, record_bytes
from docketry.llm.turn_repair import repair_conversations, apply_repairs
from docketry.sources.storage import require_path, scratch_path, size_in_bytes
from docketry.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

N_SHARDS = 40

# Spark does not create input splits smaller than this, so a small table would leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, repartitioning it across all cores if it has too few input splits."""
    path = table_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    require_path(spark, path, f"table {name}")
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    too_few_splits = (
        _MIN_SPLIT_BYTES / 4 < size_in_bytes(spark, path) < cores * _MIN_SPLIT_BYTES
    )
    return table.repartition(cores) if too_few_splits else table


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` falls into the held-out fold. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def token_digests() -> list[Column]:
    """Return the SHA-256 digests of the token ids and the decoded bytes from a tokenizer round trip."""
    return [
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, as the first batch of a new digest index."""
    return DigestIndex(spark, scratch_path(spark, "digests")).add(
        load(spark, data_dir, "documents"), "documents"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join.find_near_duplicates(load(spark, data_dir, "documents")).drop(
        "row_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained on four fifths of the labels."""
    docs = load(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    model = toxicity.train_toxicity_model(
        docs, load(spark, data_dir, "labels").where(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", "predicted", "margin"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and their decoded bytes."""
    return byte_bpe.round_trip(load(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", *token_digests()
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and list the benchmark items in each document, whether verbatim or with changed numbers, names and units."""
    docs = load(spark, data_dir, "documents")
    flagged = decontamination.flag_leaks(
        docs, decontamination.find_leaks(docs, load(spark, data_dir, "benchmark"))
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under byte PPM and word-unigram models trained on 6/7 of the corpus."""
    docs = load(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    train_docs = docs.where(~is_held_out)
    unigrams, train_tokens = ppm.train_unigrams(train_docs)
    return score_texts(
        docs, {"base": unigrams, "ppm": ppm.train_ppm(train_docs)}
    ).select(
        "doc_id",
        is_held_out,
        F.col("base.n_events").alias("n_tokens"),
        F.col("base.n_seen").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        F.col("base.log10_p").alias("base_score"),
        F.col("ppm.log10_p").alias("score"),
        (F.col("ppm.log10_p") / F.log10(F.lit(0.5)) / F.col("ppm.n_events")).alias(
            "bits_per_byte"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving the layout of paragraphs, lists and tables."""
    return html_text.extract_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, using a model trained on three quarters of the corpus."""
    docs = load(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    model = language_id.train_language_model(docs.where(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 20-word windows, and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeats(load(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those matched by the base patterns."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pii", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_digest = F.sha2(
        format_spans(F.filter("pii", lambda span: span.base)), 256
    ).alias("base_sha256")
    annotated = find_personal_data(load(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id",
        *map(count_spans, BASE_PATTERNS),
        base_digest,
        format_spans(F.col("pii")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, in id order, across 40 shards of nearly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    records = load(spark, data_dir, "documents").select(
        "doc_id", record_bytes().alias("size"), checksum
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, N_SHARDS, F.col("size")).select(
        *records.columns, size_metric, "shard", "slot", grown_shard
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trie of the conversations that stores each shared prefix once and reports the savings."""
    turns = load(spark, data_dir, "conversations")
    return with_last_turns(build_prefix_trie(turns).nodes, turns)


def mended_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that make user and assistant turns alternate."""
    return apply_repairs(repair_conversations(load(spark, data_dir, "conversations")))


QUERIES = (
    exact_duplicates,
    near_duplicates,
    toxicity_scores,
    token_round_trip,
    benchmark_leaks,
    text_likelihoods,
    page_texts,
    document_languages,
    repeated_passages,
    personal_data,
    balanced_shards,
    conversation_trie,
    mended_conversations,
)
