"""End-to-end build pipeline from a store's raw files and the lookup service to the class graphs.

1. Extract the InChIKeys of the compounds in a mention release.
2. Look up each key with the service and persist every attempt.
3. Publish both class graphs, the list of failed keys, and a provenance file.

The first two steps checkpoint their results in the store, so the next build of the same release
resumes an interrupted one. Once a build is published or rejected, the next starts from scratch.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripleloom import __version__, files
from tripleloom.catalog.layout import encode_folder_name
from tripleloom.catalog.manifests import KEY_DATASET
from tripleloom.catalog.runs import build_provenance_triples
from tripleloom.catalog.store import Store
from tripleloom.classes.graphs import explode_parent_classes, write_graphs
from tripleloom.graph.mapping import PropertyMapping
from tripleloom.graph.relations import LINK_PREDICATES
from tripleloom.lookup.attempts import PENDING
from tripleloom.lookup.cache import AnswerCache
from tripleloom.lookup.fetch import Service, TryLog, fetch
from tripleloom.lookup.followup import write_failed_ids
from tripleloom.operators.joins import anti_join, spread_join
from tripleloom.plans.extract import PAIR_SCHEMA, extract_pairs
from tripleloom.sinks.commits import CommitLog
from tripleloom.sinks.rdf import ntriples_line
from tripleloom.sources.text import MALFORMED_SCHEMA
from tripleloom.workspace import (
    materialize,
    read_parquet,
    run_in_parallel,
    scratch_tables,
)

SOFTWARE = f"tripleloom {__version__}"


class RefusedBuild(Exception):
    """Raised when a strict build fails validation. The published output is left unchanged."""

    def __init__(self, verdict: str, detail: str):
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


class GraphBuild:
    """A single build of the class graphs for a mention release. Releases default to the latest.

    Keys found in ``cache`` are not requested again, and new definitive responses are added to it.
    ``manifest`` overrides the store's manifest path; its parent folder name is used as its release.

    A ``strict`` build raises `RefusedBuild` with the first of these verdicts that applies:
    ``broken_manifest``, ``no_key_files``, ``missing_file`` and ``empty_graphs``. The first three
    are checked before any request is sent. Malformed statements in other files are only
    quarantined.
    """

    def __init__(
        self,
        store: Store,
        service: Service,
        release: str | None = None,
        key_release: str | None = None,
        link_predicates: Sequence[str] = LINK_PREDICATES,
        cache: AnswerCache | None = None,
        manifest: str | None = None,
        strict: bool = False,
    ):
        spark, layout = store.spark, store.layout
        self._store = store
        self._service = service
        self.release = store.resolve_release(layout.mentions, release)
        self._manifest = manifest or store.resolve_manifest(key_release)
        self._link_predicates = list(link_predicates)
        self._cache = cache
        self._strict = strict
        self.folder = f"{layout.graphs}/{encode_folder_name(self.release)}"

        state_folder = layout.state_folder(self.release)
        self._ended = CommitLog(spark, state_folder)
        self._build_no = self._ended.next_version()
        self._inputs = CommitLog(spark, f"{state_folder}/build-{self._build_no}/inputs")
        self.tries = TryLog(spark, f"{state_folder}/build-{self._build_no}/tries")
        self._earlier_tries = self.tries.read()

    def run(self) -> None:
        """Run or resume the extract, lookup and publish steps."""
        self.look_up()
        if self._cache:
            self._cache.merge(self.tries.as_request_log())
        self._publish()

    def look_up(self, last_try: int | None = None) -> None:
        """Run only the extract and lookup steps. Attempts after ``last_try`` are deferred."""
        if self._strict:
            with scratch_tables(self._store.spark):
                self._check_manifest()
        fetch(self._uncached(self.pairs()), self._service, self.tries, last_try)

    def pairs(self) -> DataFrame:
        """Return the (cid, inchikey) pairs that this build classifies."""
        return read_parquet(
            self._store.spark, PAIR_SCHEMA, f"{self.input_folder()}/pairs"
        )

    def quarantine(self) -> DataFrame:
        """Return the input statements that failed to parse."""
        return read_parquet(
            self._store.spark, MALFORMED_SCHEMA, f"{self.input_folder()}/quarantine"
        )

    def input_folder(self) -> str:
        """Return the folder holding ``pairs`` and ``quarantine``, extracting them on first use.

        A restart with different settings extracts them again but keeps the persisted attempts.
        """
        spark = self._store.spark
        settings = {
            "manifest": self._manifest,
            "link_predicates": self._link_predicates,
        }
        for commit in self._inputs.commits():
            if self._record(commit.folder)["settings"] == settings:
                return commit.folder
        metadata = {"settings": settings, "started_at": datetime.now(UTC).isoformat()}
        with scratch_tables(spark), self._inputs.commit("inputs") as commit:
            extract_pairs(self._store, commit.folder, self.release, **settings)
            files.write_text_file(
                spark, f"{commit.folder}/build.json", json.dumps(metadata)
            )
        return commit.folder

    def report(self) -> DataFrame:
        """Return each pair's ``outcome``, ``n_triples`` and attempts before and after a restart.

        ``tries_before`` counts the attempts already persisted when this build was initialized.
        """
        prior_attempts = self._earlier_tries.groupBy("inchikey").agg(
            F.max("try_no").alias("tries_before")
        )
        triples_by_key = explode_parent_classes(self._answers()).groupBy("inchikey")
        key_stats = (
            self._outcomes()
            .join(prior_attempts, "inchikey", "left")
            .join(triples_by_key.agg(count("*").alias("n_triples")), "inchikey", "left")
        )
        return (
            spread_join(self.pairs(), key_stats, "inchikey", "left")
            .fillna({"tries": 0, "tries_before": 0, "outcome": PENDING, "n_triples": 0})
            .withColumn("tries_after", col("tries") - col("tries_before"))
            .select(
                "cid", "inchikey", "tries_before", "tries_after", "outcome", "n_triples"
            )
        )

    def _check_manifest(self) -> None:
        parsed = self._store.read_manifests([self._manifest])
        if malformed := parsed.broken.orderBy("first_line").first():
            self._refuse(
                "broken_manifest", f"line {malformed.first_line} of {self._manifest}"
            )
        key_files = self._store.dump_files(KEY_DATASET, parsed)
        if key_files.isEmpty():
            self._refuse("no_key_files", f"{self._manifest} lists none")
        if missing := self._store.first_missing(key_files):
            self._refuse("missing_file", missing)

    def _refuse(self, verdict: str, detail: str) -> NoReturn:
        with self._ended.commit("refused", self._build_no) as commit:
            files.write_text_file(
                self._store.spark, f"{commit.folder}/{verdict}.txt", detail
            )
        raise RefusedBuild(verdict, detail)

    @cached_property
    def _cached(self) -> DataFrame | None:
        """A snapshot of the cached responses for this build's keys, before it updates the cache."""
        return self._cache and materialize(
            self._cache.replies_for(self.pairs()), "cached"
        )

    def _uncached(self, df: DataFrame) -> DataFrame:
        return df if self._cached is None else anti_join(df, self._cached, "inchikey")

    def _answers(self) -> DataFrame:
        return self._with_cached(self.tries.answers())

    def _outcomes(self) -> DataFrame:
        return self._with_cached(self.tries.outcomes(self._service.max_tries))

    def _with_cached(self, fetched: DataFrame) -> DataFrame:
        """Merge ``fetched`` (one row per key) with the cached rows, which take precedence."""
        if self._cached is None:
            return fetched
        cached = self._cached.withColumnRenamed("kind", "outcome")
        return (
            self._uncached(fetched)
            .unionByName(cached, allowMissingColumns=True)
            .select(fetched.columns)
        )

    def _record(self, input_folder: str) -> dict:
        return json.loads(
            files.read_text_file(self._store.spark, f"{input_folder}/build.json")
        )

    def _publish(self) -> None:
        spark, pairs = self._store.spark, self.pairs()
        failed_ids_path = f"{self.folder}/failed_ids.txt"
        with scratch_tables(spark):
            enriched_pairs = materialize(
                spread_join(pairs, self._answers(), "inchikey"), "answered"
            )
            if self._strict and explode_parent_classes(enriched_pairs).isEmpty():
                self._refuse("empty_graphs", "no mentioned compound has a class")
            with self._ended.commit("published", self._build_no):
                run_in_parallel(
                    spark,
                    lambda: write_graphs(
                        enriched_pairs, self.folder, self._store.vocabulary
                    ),
                    lambda: write_failed_ids(pairs, self._outcomes(), failed_ids_path),
                )
                path = self._store.layout.provenance_file(self.release)
                files.write_text_file(spark, path, self._provenance())

    def _provenance(self) -> str:
        """Serialize this run's provenance (about a dozen triples) as N-Triples."""
        layout = self._store.layout
        key_release = self._manifest.split("/")[-2]
        started_at = self._record(self._inputs.commits()[0].folder)["started_at"]
        fields = {
            "run_id": f"{layout.graph_database}-{encode_folder_name(self.release)}-{self._build_no}",
            "category": layout.literature_category,
            "db_name": layout.graph_database,
            "release_name": self.release,
            "run_note": f"Compound class graphs, built on Spark {self._store.spark.version}",
            "started_at": datetime.fromisoformat(started_at),
            "ended_at": datetime.now(UTC),
            "input_paths": [
                f"{layout.mentions}/{self.release}",
                self._manifest,
                layout.path(layout.chemistry_category, KEY_DATASET, key_release),
            ],
            "output_paths": [self.folder],
        }
        run_metadata = self._store.spark.range(0, 1, 1, 1).withColumns(
            {name: lit(value) for name, value in fields.items()}
        )
        software = PropertyMapping.one("prov:wasAssociatedWith", lit(SOFTWARE))
        triples = build_provenance_triples(
            run_metadata, self._store.vocabulary, [software]
        )
        return "".join(
            f"{line}\n" for (line,) in triples.select(ntriples_line()).collect()
        )
