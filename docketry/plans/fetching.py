"""Classify recorded responses and use them to resolve the fetch status of worklist entries.

Page metrics are computed during the scan. Only those metrics are shuffled until the pages to save are known.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.text import first_matching_rule
from docketry.operators.groups import last_per_key, lookup, top_per_key
from docketry.operators.ordered import number_rows
from docketry.plans.pages import is_complete
from docketry.plans.worklist import NO_LINK, PENDING, SKIPPED, VERDICT_OK
from docketry.sources.storage import materialize

# A response with fewer code points is a blank or access-check page rather than a decision.
MIN_PAGE_CHARS = 500

# Maximum gap between failed attempts in a burst, and the minimum burst size that suggests the site blocked a run.
BURST_GAP_SECONDS, BURST_MIN_FAILURES = 60, 3

GOOD = "good"
TOO_SHORT = "too_short"
NO_PAGE = "no_page"
FETCHED, FAILED = "fetched", "failed"

_URL_KEY = ("list_id", "url")
_ATTEMPT_ORDER = ("tried_at", "response_id")
_PROCESSING_ORDER = ("list_id", "list_index")


def classify_response(n_chars: Column) -> Column:
    """Classify a response by length as ``GOOD``, ``TOO_SHORT`` or ``NO_PAGE``."""
    return first_matching_rule(
        [(n_chars >= MIN_PAGE_CHARS, GOOD), (n_chars.isNotNull(), TOO_SHORT)], NO_PAGE
    )


def response_quality(responses: DataFrame) -> DataFrame:
    """Return each response's length, verdict and attempt number within its list and URL."""
    response_lengths = responses.select(
        *_URL_KEY, *_ATTEMPT_ORDER, F.length("html").alias("n_chars")
    )
    return number_rows(
        response_lengths,
        _URL_KEY,
        _ATTEMPT_ORDER,
        "try_no",
        sized_by=responses,
        drop_copies=True,
    ).select(
        "response_id",
        F.col("try_no").cast("int"),
        "n_chars",
        classify_response(F.col("n_chars")).alias("verdict"),
    )


def retry_backlog(responses: DataFrame) -> DataFrame:
    """Return the URLs that never returned a good page in any list, with their latest failure reason."""
    failure_reason = F.when(F.col("html").isNotNull(), TOO_SHORT).otherwise(
        F.coalesce("error", F.lit(NO_PAGE))
    )
    is_good = classify_response(F.length("html")) == GOOD
    attempts = responses.select(
        *_URL_KEY,
        *_ATTEMPT_ORDER,
        failure_reason.alias("problem"),
        is_good.alias("good"),
    ).distinct()
    url_stats = attempts.groupBy("url").agg(
        F.bool_or("good").alias("ever_good"),
        F.count("*").alias("n_tries"),
        F.count_distinct("list_id").alias("n_lists"),
        F.max("tried_at").alias("last_tried_at"),
        F.max_by("problem", F.struct(*_ATTEMPT_ORDER)).alias("last_problem"),
    )
    return url_stats.where(~F.col("ever_good")).drop("ever_good")


def _summarize_attempts(
    responses: DataFrame, tries: int, key_columns: Sequence[str]
) -> DataFrame:
    """Return the attempt count and first successful attempt per key, within the ``tries`` limit."""
    is_good = classify_response(F.length("html")) == GOOD
    complete = is_complete(F.octet_length("html"))
    attempts = responses.select(
        *key_columns, *_ATTEMPT_ORDER, is_good.alias("good"), complete.alias("complete")
    ).distinct()
    success = F.when(F.col("good"), F.struct("try_no", "response_id", "complete"))
    allowed_attempts = top_per_key(
        attempts, key_columns, _ATTEMPT_ORDER, max(1, tries), "try_no"
    )
    return allowed_attempts.groupBy(*key_columns).agg(
        F.max("try_no").alias("n_tries"), F.min(success).alias("success")
    )


def resolve_fetch_status(
    worklist: DataFrame,
    responses: DataFrame,
    tries: int = 3,
    skip_existing: bool = True,
    across_lists: bool = False,
) -> DataFrame:
    """Mark each pending entry as fetched, failed or skipped, as if the lists were processed sequentially.

    Order only matters for ``skip_existing``: once a complete page is fetched for a file name, later entries with that
    name are skipped. All entries are therefore evaluated in parallel, and those after the first success are then marked
    as skipped. Entries are matched to responses from their own list, or from all lists with ``across_lists``.
    """
    is_pending = F.col("status") == PENDING
    position = F.struct(*_PROCESSING_ORDER)
    has_link = F.isnotnull("url")
    join_keys = ("url",) if across_lists else _URL_KEY
    entries = lookup(
        worklist.where(has_link),
        _summarize_attempts(responses, tries, join_keys),
        join_keys,
    )
    already_fetched = F.lit(False)
    if skip_existing:
        entries = materialize(entries)
        fetches_by_file = entries.where(is_pending & F.col("success.complete")).groupBy(
            "source_file"
        )
        entries = lookup(
            entries,
            fetches_by_file.agg(F.min(position).alias("first_landing")),
            ["source_file"],
            sized_by=entries,
        )
        already_fetched = F.col("first_landing") < position

    rules = [
        (~is_pending, F.col("status")),
        (already_fetched, SKIPPED),
        (F.col("success").isNotNull(), FETCHED),
    ]
    is_fetched = F.col("status") == FETCHED
    is_failed = F.col("status") == FAILED
    all_entries = entries.unionByName(
        worklist.where(~has_link), allowMissingColumns=True
    )
    return all_entries.withColumn("status", first_matching_rule(rules, FAILED)).select(
        *worklist.columns,
        F.coalesce(
            F.when(is_fetched, F.col("success.try_no")),
            F.when(is_failed, F.col("n_tries")),
            F.lit(0),
        ).alias("tries"),
        F.when(is_fetched, F.col("success.response_id")).alias("response_id"),
    )


def fetched_pages(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the pages to save after ``resolve_fetch_status``, using the last fetched entry per file name.

    Bodies are shuffled once, by ``response_id``. If only a few are needed, Spark filters the rest before the shuffle.
    """
    fetched = outcomes.where(F.col("status") == FETCHED).select(
        "source_file", "response_id", *_PROCESSING_ORDER
    )
    latest_fetches = materialize(
        last_per_key(fetched, ["source_file"], _PROCESSING_ORDER).drop(
            *_PROCESSING_ORDER
        )
    )
    bodies = (
        responses.where(classify_response(F.length("html")) == GOOD)
        .select(
            "response_id",
            F.col("html").cast("binary").alias("content"),
            F.col("tried_at").alias("landed_at"),
        )
        .dropDuplicates(["response_id"])
        .join(latest_fetches, "response_id", "left_semi")
    )
    return bodies.join(latest_fetches, "response_id").select(
        "source_file", "content", "landed_at", "response_id"
    )


def run_counters(verdicts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return status counts and an exit code per list file: 1 if it is unusable or any entry failed or has no link."""
    counts = outcomes.groupBy("list_id").agg(
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in (FETCHED, SKIPPED, FAILED, NO_LINK)
        )
    )
    return (
        verdicts.select("list_id", "verdict")
        .join(counts, "list_id", "left")
        .fillna(0)
        .withColumns(
            {
                "n_ok": F.col("n_fetched") + F.col("n_skipped"),
                "n_bad": F.col("n_failed") + F.col("n_no_link"),
            }
        )
        .withColumn(
            "exit_code",
            ((F.col("n_bad") > 0) | (F.col("verdict") != VERDICT_OK)).cast("int"),
        )
        .drop("verdict")
    )


def failure_bursts(failures: DataFrame) -> DataFrame:
    """Sessionize failed attempts ``(list_id, url, tried_at)`` into bursts. Each attempt must appear only once.

    Timestamps are bucketed by the maximum gap, so failures in one bucket always belong to the same burst. The window
    runs over buckets only, so its size is bounded by a list's time span regardless of its number of attempts.
    """
    tried_at = F.col("tried_at")
    seconds_since_year_one = F.timestamp_diff(
        "SECOND", F.expr("TIMESTAMP_NTZ'0001-01-01'"), tried_at
    )
    bucketed = failures.withColumn(
        "slot", F.floor(seconds_since_year_one / BURST_GAP_SECONDS)
    )
    bucket_window = Window.partitionBy("list_id").orderBy("slot")
    max_gap = F.make_dt_interval(secs=F.lit(BURST_GAP_SECONDS))
    starts_new_burst = (
        F.min(tried_at) - F.lag(F.max(tried_at)).over(bucket_window) > max_gap
    )
    buckets = bucketed.groupBy("list_id", "slot").agg(
        starts_new_burst.alias("follows_pause")
    )
    burst_ids = buckets.select(
        "list_id",
        "slot",
        F.count_if("follows_pause").over(bucket_window).alias("burst_no"),
    )
    bursts = (
        lookup(bucketed, burst_ids, ["list_id", "slot"], "inner")
        .groupBy("list_id", "burst_no")
        .agg(
            F.min(tried_at).alias("first_at"),
            F.max(tried_at).alias("last_at"),
            F.count("*").alias("n_failures"),
            F.count_distinct("url").alias("n_urls"),
        )
    )
    return bursts.where(F.col("n_failures") >= BURST_MIN_FAILURES).drop("burst_no")
