"""Audit rate-limit compliance across all fetch runs. Requests may be heavily skewed towards one host."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.operators.ordered import OrderedGroups, number_rows, sum_before

LOAD_WINDOW_SECONDS = 60


def _extract_host(url: Column) -> Column:
    lowercase_url = F.translate(url, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract(lowercase_url, r"\Ahttps?://([^/?#]*)", 1)


def daily_request_rates(
    responses: DataFrame, min_gap_seconds: float = 1.5, max_attempts: int = 3
) -> DataFrame:
    """Return attempt counts, rate and retry limit violations, and peak load per minute for each host and day.

    An attempt is too soon if it comes less than ``min_gap_seconds`` after the host's previous one from any list, and
    over the limit if its list has already requested the URL ``max_attempts`` times. ``peak_at`` is the time of the
    first attempt that ends a peak minute. Duplicate deliveries count once, and URLs without a host are ignored.

    Each attempt increments two running counts, then decrements one after the gap and the other after a minute. These
    can be summed in slices, so no single task has to hold all of a host's attempts, as it would with a sliding window.
    """
    if min_gap_seconds < 0:
        raise InvalidConfigError("The gap between tries cannot be negative.")
    url_key = ["list_id", "url"]
    order_by = ["tried_at", "response_id"]
    tried_at = F.col("tried_at")
    requests = responses.select(
        *url_key, *order_by, _extract_host(F.col("url")).alias("host")
    ).where(F.col("host") != "")
    attempts = number_rows(
        requests, url_key, order_by, "try_no", sized_by=responses, drop_copies=True
    )
    counters = "n_tries", "n_over_limit", "within_gap", "within_minute"

    def make_event(offset_seconds: float, **deltas: Column | int) -> Column:
        event_time = (tried_at + F.make_dt_interval(secs=F.lit(offset_seconds))).alias(
            "at"
        )
        return F.struct(
            event_time,
            *(F.lit(deltas.get(name, 0)).cast("int").alias(name) for name in counters)
        )

    start_event = make_event(
        0,
        n_tries=1,
        n_over_limit=F.col("try_no") > max_attempts,
        within_gap=1,
        within_minute=1,
    )
    events = F.array(
        start_event,
        make_event(min_gap_seconds, within_gap=-1),
        make_event(LOAD_WINDOW_SECONDS, within_minute=-1),
    )
    net_deltas = (
        attempts.select("host", F.inline(events))
        .groupBy("host", "at")
        .agg(*(F.sum(n).alias(n) for n in counters))
    )
    running_counts = OrderedGroups.of(net_deltas, ["host"], ["at"]).measure(
        gap_before=sum_before(F.col("within_gap")),
        minute_before=sum_before(F.col("within_minute")),
    )
    n_others_in_gap = F.col("gap_before") + F.col("within_gap") - 1
    load = F.col("minute_before") + F.col("within_minute")
    return (
        running_counts.rows()
        .where("n_tries > 0")
        .groupBy("host", F.to_date("at").alias("fetch_date"))
        .agg(
            F.sum("n_tries").alias("n_tries"),
            F.sum(F.least("n_tries", F.greatest(n_others_in_gap, F.lit(0)))).alias(
                "n_too_soon"
            ),
            F.sum("n_over_limit").alias("n_over_limit"),
            F.max(load).alias("peak_load"),
            F.min_by("at", F.struct(-load, "at")).alias("peak_at"),
        )
    )
