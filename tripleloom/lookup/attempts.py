"""Apply the retry policy to the request log.

The log has one row per request and may contain duplicates. A key's attempts are ordered by
``requested_at``, then ``attempt_id``. The first non-failed attempt within `MAX_TRIES` determines
the key's outcome. Later attempts are repeat lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, when

from tripleloom.functions import replies
from tripleloom.functions.replies import CLASS_FIELD_TYPES, FAILED, OK
from tripleloom.operators.columns import with_computed
from tripleloom.operators.ordered import top_k

MAX_TRIES = 11
EXHAUSTED = "exhausted"
PENDING = "pending"

ATTEMPT_ORDER = ("requested_at", "attempt_id")
PARENTS = ("direct_parent", "alternative_parents")


def with_parsed_reply(log: DataFrame, *fields: str) -> DataFrame:
    """Add each response's ``kind`` and, if it is ok, the class ids from the given body fields."""
    status = col("http_status")
    body = col("body")
    parsed = col("_parsed")
    parse_expr = when(replies.is_success(status), replies.parse_body(body, fields))
    kind = replies.classify_response(
        status, col("error_text"), replies.is_well_formed(parsed, body)
    )
    is_ok = col("kind") == OK
    class_columns = {
        name: when(is_ok, replies.extract_class_ids(parsed, body, name))
        for name in fields
    }
    classified = with_computed(with_computed(log, "_parsed", parse_expr), "kind", kind)
    return classified.withColumns(class_columns).drop("_parsed")


def parse_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Select each row's key, sort columns and ``kind``, plus ``columns`` from the log or body.

    This needs no shuffle and drops response bodies unless requested, which keeps them out of later
    shuffles. It also supports streaming DataFrames.
    """
    fields = [column for column in columns if column in CLASS_FIELD_TYPES]
    return with_parsed_reply(log, *fields).select(
        "inchikey", *ATTEMPT_ORDER, "kind", *columns
    )


def distinct_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Like `parse_attempts`, but deduplicated to one row per attempt."""
    return parse_attempts(log, *columns).distinct()


def first_attempts(attempts: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Return each key's first ``max_tries`` distinct attempts, numbered by ``try_no``."""
    return top_k(attempts, ["inchikey"], ATTEMPT_ORDER, max_tries, "try_no")


def tries(attempts: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Return each key's distinct attempts through its first non-failure, counted in ``tries``."""
    key_window = Window.partitionBy("inchikey")
    terminal_try_no = F.min(when(col("kind") != FAILED, col("try_no"))).over(key_window)
    return (
        first_attempts(attempts, max_tries)
        .withColumn(
            "tries", coalesce(terminal_try_no, F.max("try_no").over(key_window))
        )
        .filter(col("try_no") <= col("tries"))
    )


def outcome_after(kind: Column, try_no: Column, max_tries: int = MAX_TRIES) -> Column:
    """Derive a key's outcome from the ``kind`` and ``try_no`` of its last attempt."""
    return (
        when(kind != FAILED, kind)
        .when(try_no >= max_tries, EXHAUSTED)
        .otherwise(PENDING)
    )


def outcomes(log: DataFrame, *columns: str, max_tries: int = MAX_TRIES) -> DataFrame:
    """Return each key's ``outcome`` and ``tries`` count, with ``columns`` from its last attempt."""
    return _last_tries(distinct_attempts(log, *columns), max_tries)


def answers(log: DataFrame, *fields: str) -> DataFrame:
    """Return the given class fields for each key whose outcome is ok."""
    return (
        outcomes(log, *fields).filter(col("outcome") == OK).select("inchikey", *fields)
    )


def outcome_report(log: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Report each key's outcome, the attempt that determined it, and its total ``n_attempts``."""
    totals = log.groupBy("inchikey").agg(
        count_distinct("attempt_id").alias("n_attempts")
    )
    is_resolved = col("kind") != FAILED
    return (
        outcomes(log, max_tries=max_tries)
        .join(totals, "inchikey")
        .select(
            "inchikey",
            "outcome",
            "tries",
            when(is_resolved, col("attempt_id")).alias("attempt_id"),
            when(is_resolved, col("requested_at")).alias("decided_at"),
            "n_attempts",
        )
    )


def parse_successful_replies(log: DataFrame) -> DataFrame:
    """Extract parent classes and a ``well_formed`` flag from responses with a success status."""
    successes = log.filter(replies.is_success(col("http_status")))
    return distinct_attempts(successes, *PARENTS).select(
        "attempt_id", "inchikey", (col("kind") == OK).alias("well_formed"), *PARENTS
    )


def _last_tries(attempts: DataFrame, max_tries: int) -> DataFrame:
    return (
        tries(attempts, max_tries)
        .filter(col("try_no") == col("tries"))
        .withColumn("outcome", outcome_after(col("kind"), col("try_no"), max_tries))
        .drop("try_no")
    )
