"""Build from publisher-delivered manifests without letting invalid ones overwrite valid graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tripleloom import files
from tripleloom.catalog.layout import Layout
from tripleloom.catalog.manifests import KEY_DATASET
from tripleloom.catalog.store import Store, TableStore
from tripleloom.classes.graphs import GRAPH_NAMES, read_graph_lines
from tripleloom.functions.paths import is_at_depth
from tripleloom.lookup.fetch import Service
from tripleloom.plans.build import GraphBuild, RefusedBuild
from tripleloom.sources.full_turtle import parse_full_turtle
from tripleloom.sources.tables import read_table
from tripleloom.sources.text import ParseResult
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize_all

INBOX = "/inbox/manifests"
REPORT_SCHEMA = (
    "file_path string, verdict string, n_key_files bigint, live_path string, n_direct bigint, "
    "n_alternative bigint"
)


class InboxStore(TableStore):
    """An archived store that reads its manifests from ``<inbox>/<day>/<release>``.

    Publishers use the full Turtle grammar. All their manifests are parsed up front, and ``paths``
    lists them in sorted order. Dump files are still parsed line by line.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        layout: Layout,
        vocabulary: Vocabulary = VOCABULARY,
        inbox: str = INBOX,
    ):
        super().__init__(spark, data_dir, layout, vocabulary)
        path = col("file_path")
        is_manifest = is_at_depth(path, inbox, 3) & path.endswith(
            f"/{layout.manifest_file}"
        )
        lines = read_table(spark, data_dir, "inbox_lines").filter(is_manifest)
        self.paths = sorted(
            row.file_path for row in lines.select(path).distinct().collect()
        )
        parsed = parse_full_turtle(lines, vocabulary)
        self.delivered = ParseResult(*materialize_all(*parsed, label="delivered"))

    def read_manifests(self, paths: Sequence[str]) -> ParseResult:
        is_requested = col("file_path").isin(list(paths))
        return ParseResult(*(df.filter(is_requested) for df in self.delivered))


def publish_sequentially(
    store: Store, service: Service, manifests: Sequence[str]
) -> DataFrame:
    """Run a strict build per manifest into one output folder and return a `REPORT_SCHEMA` report.

    ``live_path`` is the most recently published of these manifests. Triple counts are read from the
    published folders after each attempt.
    """
    spark, report, live_path = store.spark, [], None
    release = store.resolve_release(store.layout.mentions)
    for path in manifests:
        build = GraphBuild(store, service, release, manifest=path, strict=True)
        try:
            build.run()
            verdict, live_path = "published", path
        except RefusedBuild as error:
            verdict = error.verdict
        n_key_files = store.dump_files(
            KEY_DATASET, store.read_manifests([path])
        ).count()
        report.append(
            (
                path,
                verdict,
                n_key_files,
                live_path,
                *_count_published_triples(spark, build.folder),
            )
        )
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _count_published_triples(spark: SparkSession, folder: str) -> list[int]:
    if not files.exists(spark, folder):
        return [0] * len(GRAPH_NAMES)
    counts = [count_if(col("graph_name") == name) for name in GRAPH_NAMES]
    return list(read_graph_lines(spark, folder).agg(*counts).first())
