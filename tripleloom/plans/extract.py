"""Extract the InChIKeys of compounds mentioned in the literature from a store's raw files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from tripleloom.catalog.manifests import KEY_DATASET
from tripleloom.catalog.store import Store
from tripleloom.graph import relations
from tripleloom.graph.relations import LINK_PREDICATES
from tripleloom.workspace import run_in_parallel, write_table

PAIR_SCHEMA = "cid string, inchikey string, n_files bigint"


def extract_pairs(
    store: Store,
    folder: str,
    mention_release: str | None = None,
    manifest: str | None = None,
    link_predicates: Sequence[str] = LINK_PREDICATES,
) -> DataFrame:
    """Return the distinct (cid, inchikey) pairs of mentioned compounds.

    ``n_files`` counts the files that link each pair. The mention release and ``manifest`` path
    default to the latest. The result is written to ``<folder>/pairs``, and statements that fail to
    parse to ``<folder>/quarantine``.
    """
    mentions, keys = run_in_parallel(
        store.spark,
        lambda: store.read_mentions(mention_release),
        lambda: store.read_dumps(KEY_DATASET, [manifest or store.resolve_manifest()]),
    )
    links = relations.links(keys.triples, link_predicates, store.vocabulary)
    pairs = (
        relations.filter_mentioned_links(links, relations.mentions(mentions.triples))
        .groupBy("cid", "inchikey")
        .agg(count_distinct("file_path").alias("n_files"))
    )
    stored_pairs, _ = run_in_parallel(
        store.spark,
        lambda: write_table(pairs, f"{folder}/pairs"),
        lambda: write_table(
            mentions.broken.unionByName(keys.broken), f"{folder}/quarantine"
        ),
    )
    return stored_pairs
