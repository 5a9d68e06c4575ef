"""Streaming jobs that process newly harvested mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size, struct, when
from pyspark.sql.streaming import StreamingQuery

from tripleloom.catalog.layout import LAYOUT, Layout
from tripleloom.functions.paths import relative_segments
from tripleloom.graph.relations import mentions
from tripleloom.sources.ntriples import parse_lines
from tripleloom.streaming.job import StreamJob, TableJob
from tripleloom.streaming.repeats import deduplicate_stream
from tripleloom.workspace import read_parquet


class MentionIngest(StreamJob):
    """Appends incoming mentions, deduplicated per release, and quarantines malformed lines.

    Both outputs are partitions of one file sink, so they are committed atomically.
    """

    _MENTION = ("release_name", "publication", "compound")
    _BROKEN = ("file_path", "line_no", "line_text", "reason")
    _SCHEMA = (
        "release_name string, publication string, compound string, file_path string, "
        "line_no bigint, line_text string, reason string, part string"
    )

    def start(self, lines_df: DataFrame, layout: Layout = LAYOUT) -> StreamingQuery:
        """Ingest a stream with ``file_path``, ``line_no`` and ``line_text`` columns.

        Lines that do not come from a release's mention files are ignored.
        """
        segments = relative_segments(col("file_path"), layout.mentions)
        release = get(segments, 0)
        folder = get(segments, 1)
        is_mention_file = (
            (release != "") & (folder == layout.mention_folder) & (size(segments) > 2)
        )
        is_malformed = col("reason").isNotNull()
        parsed_df = (
            parse_lines(lines_df.filter(is_mention_file))
            .filter(is_malformed | (col("o_kind") == "iri"))
            .select(
                release.alias("release_name"),
                col("s").alias("publication"),
                col("o").alias("compound"),
                *[when(is_malformed, col(name)).alias(name) for name in self._BROKEN],
            )
        )
        partition = when(is_malformed, "quarantine").otherwise("mentions")
        writer = (
            deduplicate_stream(parsed_df)
            .withColumn("part", partition)
            .writeStream.partitionBy("part")
        )
        return self._start(
            writer.format("parquet").option("path", f"{self.folder}/table")
        )

    def read(self) -> DataFrame:
        """Return the distinct mentions ingested so far for each release."""
        return self._part("mentions").select(*self._MENTION)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return self._part("quarantine").select(*self._BROKEN)

    def _part(self, partition: str) -> DataFrame:
        sink_df = read_parquet(self.spark, self._SCHEMA, f"{self.folder}/table")
        return sink_df.filter(col("part") == partition)


class CompoundRegistry(TableJob):
    """Tracks the first and last harvest time and the mention count of each compound."""

    SCHEMA = (
        "compound string, first_seen timestamp, last_seen timestamp, first_publication string, "
        "n_rows bigint"
    )
    KEYS = ("compound",)

    def start(self, mention_triples_df: DataFrame) -> StreamingQuery:
        """Aggregate a stream of mention triples with a nullable ``harvested_at`` column."""
        harvested_at = col("harvested_at")
        earliest_mention = F.min(
            when(harvested_at.isNotNull(), struct(harvested_at, "publication"))
        )
        registry_df = (
            mentions(mention_triples_df)
            .groupBy("compound")
            .agg(
                F.min(harvested_at).alias("first_seen"),
                F.max(harvested_at).alias("last_seen"),
                earliest_mention["publication"].alias("first_publication"),
                count("*").alias("n_rows"),
            )
        )
        return self._merge_batches(registry_df)
