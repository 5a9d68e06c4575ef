"""Load, latency and retry metrics for the classification service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tripleloom.functions.replies import RESPONSE_KINDS
from tripleloom.functions.times import SECONDS_PER_HOUR, period_start, utc_date
from tripleloom.lookup.attempts import MAX_TRIES, distinct_attempts, tries
from tripleloom.operators.ordered import scan

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of each approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def hourly_load(log: DataFrame, limit: int = 12) -> DataFrame:
    """Return the request count, ``peak_load`` and count of requests over ``limit`` per UTC hour.

    A request's load is the number of requests in flight when it starts, including itself. To avoid
    a self-join, the load is computed as a running sum of +1 at each start and -1 at each end.
    """

    def make_event(micros: Column, delta: int) -> Column:
        return struct(micros.alias("micros"), lit(delta).alias("change"))

    start = unix_micros("requested_at")
    end = start + col("latency_ms").cast("bigint") * 1000
    load_deltas = (
        log.filter(col("latency_ms") > 0)
        .select("attempt_id", "requested_at", "latency_ms")
        .distinct()
        .select(inline(array(make_event(start, 1), make_event(end, -1))))
        .groupBy("micros")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("n_started"),
        )
    )
    load = col("load")
    n_started = col("n_started")
    hour = period_start(timestamp_micros("micros"), SECONDS_PER_HOUR)
    return (
        scan(load_deltas, [], ["micros"], sums={"load": col("change")})
        .filter(n_started > 0)
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.sum(n_started).alias("n_requests"),
            F.max(load).alias("peak_load"),
            F.sum(when(load > limit, n_started).otherwise(0)).alias("n_over_limit"),
        )
    )


def latency_quantiles(log: DataFrame) -> DataFrame:
    """Return approximate p50, p95 and p99 latencies per UTC day and response kind."""
    quantiles = percentile_approx(
        "latency_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        distinct_attempts(log.filter(col("latency_ms").isNotNull()), "latency_ms")
        .groupBy(utc_date(col("requested_at")).alias("request_day"), "kind")
        .agg(
            count("*").alias("n_attempts"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def yield_by_try(log: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Count responses by kind for each try number, to help tune the retry limit.

    ``decided_share`` is the cumulative fraction of requested keys resolved after that many tries.
    """
    kind_counts = [
        count_if(col("kind") == kind).alias(f"n_{kind}") for kind in RESPONSE_KINDS
    ]
    by_try = tries(distinct_attempts(log), max_tries).groupBy("try_no")
    # An unpartitioned window is safe here: there is only one row per try number.
    try_window = Window.orderBy("try_no")
    n_resolved = F.sum(col("n_requests") - col("n_failed")).over(try_window)
    return by_try.agg(count("*").alias("n_requests"), *kind_counts).withColumn(
        "decided_share", n_resolved / first("n_requests").over(try_window)
    )
