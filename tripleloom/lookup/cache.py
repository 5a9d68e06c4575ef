"""Cache each key's latest non-failed response so that later builds can skip the request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from tripleloom.functions.replies import FAILED
from tripleloom.lookup.attempts import ATTEMPT_ORDER, PARENTS, parse_attempts
from tripleloom.operators.ordered import top_k
from tripleloom.sinks.commits import KeyedTable
from tripleloom.workspace import materialize, scratch_tables

CACHE_SCHEMA = (
    "inchikey string, attempt_id bigint, requested_at timestamp, kind string, "
    "direct_parent string, alternative_parents array<string>, error_text string"
)


class AnswerCache:
    """Stores the latest non-failed attempt per key, even if log rows arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, CACHE_SCHEMA, ["inchikey"])

    def read(self) -> DataFrame:
        """Read the cache as of the last completed merge."""
        return self._table.read().drop("error_text")

    def replies_for(self, keys: DataFrame) -> DataFrame:
        """Look up cached responses, including ``error_text``, for a materialized table of keys."""
        return self._table.read(matching=keys)

    def merge(self, log: DataFrame) -> None:
        """Upsert a batch of log rows, writing only responses newer than the cached ones."""
        non_failed = parse_attempts(log, *PARENTS, "error_text").filter(
            col("kind") != FAILED
        )
        newest_first = [desc(name) for name in ATTEMPT_ORDER]
        latest = top_k(non_failed, ["inchikey"], newest_first, 1, "recency")
        with scratch_tables(log.sparkSession):
            self._table.merge(
                self._newer_than_cached(materialize(latest, "latest-replies"))
            )

    def _newer_than_cached(self, latest: DataFrame) -> DataFrame:
        sort_key = struct(*ATTEMPT_ORDER)
        cached = self.replies_for(latest)
        joined = latest.join(
            cached.select("inchikey", sort_key.alias("cached")), "inchikey", "left"
        )
        return joined.filter(col("cached").isNull() | (sort_key > col("cached")))
