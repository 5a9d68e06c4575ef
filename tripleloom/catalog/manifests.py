"""Dataset manifests, which list the dump files of a release by download URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    replace,
    split_part,
    when,
)

from tripleloom.catalog.layout import LAYOUT, Layout
from tripleloom.catalog.releases import list_database_releases
from tripleloom.functions.paths import is_at_depth, last_segment, relative_segments
from tripleloom.graph.relations import (
    LINK_PREDICATE,
    LEGACY_LINK_PREDICATE,
    matches_predicate,
)
from tripleloom.operators.columns import union_with_source
from tripleloom.operators.joins import semi_join
from tripleloom.sources.text import ParseResult
from tripleloom.vocabulary import VOCABULARY, Vocabulary

KEY_DATASET = "inchikey"
TYPE_DATASET = "reference"

# URL substring that identifies each dataset's key files or publication type files.
URL_MARKERS = {KEY_DATASET: "pc_inchikey2compound", TYPE_DATASET: "_type"}


def extract_release_name(file_path: Column) -> Column:
    """Extract the release name from the parent directory of a manifest or dump file."""
    return split_part(file_path, lit("/"), lit(-2))


def listed_files(
    manifest_triples: DataFrame,
    layout: Layout = LAYOUT,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Extract the dump files listed in ``manifest_triples``.

    Returns ``release_name``, ``dataset``, ``address`` and the local ``file_path``. Dumps are stored
    decompressed and named after the last segment of their URL.
    """
    subjects = {vocabulary.iri(f"dataset:{name}"): name for name in URL_MARKERS}
    dataset = coalesce(*[when(col("s") == iri, name) for iri, name in subjects.items()])
    release = extract_release_name(col("file_path"))
    file_name = replace(last_segment(col("o")), lit(".gz"), lit(""))
    category_path = lit(layout.path(layout.chemistry_category))
    is_dump = col("s").isin(*subjects) & (col("p") == vocabulary.iri("void:dataDump"))
    return manifest_triples.filter(is_dump & file_name.isNotNull()).select(
        release.alias("release_name"),
        dataset.alias("dataset"),
        col("o").alias("address"),
        concat_ws("/", category_path, dataset, release, file_name).alias("file_path"),
    )


def filter_build_inputs(manifest_entries: DataFrame) -> DataFrame:
    """Filter the output of `listed_files` to key files and type files."""
    url_marker = coalesce(
        *[
            when(col("dataset") == dataset, marker)
            for dataset, marker in URL_MARKERS.items()
        ]
    )
    return manifest_entries.filter(col("address").contains(url_marker))


def count_urls_per_file(manifest_entries: DataFrame) -> DataFrame:
    """Return one row per listed file, with its distinct URL count in ``n_addresses``."""
    return manifest_entries.groupBy("file_path", "release_name", "dataset").agg(
        count_distinct("address").alias("n_addresses")
    )


def audit_dumps(
    manifest_entries: DataFrame, listing: DataFrame, layout: Layout = LAYOUT
) -> DataFrame:
    """Reconcile manifests with the store, marking each dump ok, missing, empty or unlisted."""
    path = col("entry_path")
    category_path = layout.path(layout.chemistry_category)
    segments = relative_segments(path, category_path)
    in_dump_folder = is_at_depth(path, category_path, 3) & get(segments, 0).isin(
        *URL_MARKERS
    )
    stored_dumps = listing.filter(in_dump_folder).select(
        path.alias("file_path"),
        get(segments, 1).alias("release_name"),
        "size_bytes",
        lit(True).alias("is_present"),
    )
    releases = list_database_releases(listing, layout.manifests)
    all_dumps = semi_join(stored_dumps, releases, "release_name").unionByName(
        manifest_entries.select(
            "file_path", "release_name", lit(True).alias("is_listed")
        ),
        allowMissingColumns=True,
    )
    size = F.max("size_bytes")
    finding = (
        when(count("is_present") == 0, "missing")
        .when(count("is_listed") == 0, "unlisted")
        .when(size == 0, "empty")
        .otherwise("ok")
    )
    return all_dumps.groupBy("file_path", "release_name").agg(
        finding.alias("finding"), size.alias("size_bytes")
    )


def summarize_key_dumps(
    key_files: DataFrame, dumps: ParseResult, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Count links and malformed statements for each ``file_path`` in ``key_files``.

    ``dumps`` holds the parsed file contents. ``n_links`` counts a file's distinct links, and
    ``n_own_links`` those found in no other file of the release. ``n_older`` counts distinct links
    that use the legacy predicate, which builds ignore.
    """
    release = extract_release_name(col("file_path"))
    is_link = matches_predicate(LINK_PREDICATE, "iri", vocabulary)
    links = (
        dumps.triples.filter(
            is_link | matches_predicate(LEGACY_LINK_PREDICATE, "iri", vocabulary)
        )
        .select("file_path", "s", "o", is_link.alias("is_link"))
        .distinct()
    )
    single_file_links = (
        links.filter("is_link")
        .groupBy(release, "s", "o")
        .agg(F.min("file_path").alias("file_path"), count("*").alias("n_files"))
        .filter(col("n_files") == 1)
    )
    measure_dfs = {
        "n_links": links.filter("is_link"),
        "n_own_links": single_file_links,
        "n_older": links.filter(~col("is_link")),
        "n_broken": dumps.broken,
    }
    return (
        union_with_source(
            {name: df.select("file_path") for name, df in measure_dfs.items()},
            "measure",
        )
        .unionByName(key_files.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path", release.alias("release_name"))
        .agg(*[count_if(col("measure") == name).alias(name) for name in measure_dfs])
    )
