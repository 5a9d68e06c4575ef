"""The command line: build or update the class graphs, load RDF files, or run another job."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripleloom import files
from tripleloom.catalog.inventory import build_inventory
from tripleloom.catalog.layout import LAYOUT
from tripleloom.catalog.releases import NoReleaseError
from tripleloom.catalog.store import INPUTS, FileStore
from tripleloom.classes.graphs import compute_graph_sizes
from tripleloom.corpus import Corpus
from tripleloom.functions.terms import TRIPLE_SCHEMA
from tripleloom.graph.merging import merge_dumps
from tripleloom.graph.relations import LINK_PREDICATES
from tripleloom.lookup.cache import AnswerCache
from tripleloom.lookup.client import http_get
from tripleloom.lookup.fetch import Service, make_replay_service
from tripleloom.plans.build import GraphBuild, RefusedBuild
from tripleloom.plans.load import TripleStore
from tripleloom.plans.update import ClassGraphTable
from tripleloom.session import get_session
from tripleloom.sources.full_turtle import read_full_turtle
from tripleloom.sources.tables import SCHEMAS
from tripleloom.streaming.feeds import FEEDS
from tripleloom.vocabulary import PUBLIC_VOCABULARY, VOCABULARY, Vocabulary
from tripleloom.workspace import read_parquet

_QUERY_PACKAGES = (
    "catalog",
    "classes",
    "graph",
    "learning",
    "literature",
    "lookup",
    "plans",
    "sinks",
    "sources",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with status 2 on invalid arguments and 1 on a rejected build."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripleloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError, NoReleaseError) as error:
        parser.error(str(error))
    except RefusedBuild as build_error:
        parser.exit(1, f"refused: {build_error}\n")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules. Each takes a data directory."""
    modules = [
        importlib.import_module(f"tripleloom.{name}.queries")
        for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build(options: argparse.Namespace) -> None:
    spark = get_session()
    build = GraphBuild(
        _store(spark, options),
        _service(spark, options),
        options.release,
        options.key_release,
        options.link_predicate or LINK_PREDICATES,
        AnswerCache(spark, options.cache) if options.cache else None,
        options.manifest,
        options.strict,
    )
    build.run()
    print(f"published {build.folder}")
    compute_graph_sizes(spark, build.folder).show(truncate=False)
    if n_quarantined := build.quarantine().count():
        print(
            f"{n_quarantined} unreadable statements are in {build.input_folder()}/quarantine"
        )


def _update(options: argparse.Namespace) -> None:
    spark = get_session()
    changes = ClassGraphTable(spark, options.table).update(
        _store(spark, options),
        _service(spark, options),
        options.release,
        options.key_release,
        options.link_predicate or LINK_PREDICATES,
    )
    changes.groupBy("graph_name", "change_kind").count().show(truncate=False)


def _load(options: argparse.Namespace) -> None:
    paths = {"ntriples": options.ntriples, "turtle": options.turtle}
    if not any(paths.values()):
        raise ValueError("name some files with --ntriples or --turtle")
    spark = get_session()
    store = TripleStore(spark, options.table, _build_vocabulary(options))
    store.load_paths(paths, options.replace)
    store.report().groupBy("syntax").sum("n_triples", "n_broken").show(truncate=False)


def _merge(options: argparse.Namespace) -> None:
    spark = get_session()
    if files.exists(spark, options.output):
        raise ValueError(f"{options.output} exists already")
    graph = read_parquet(spark, TRIPLE_SCHEMA, *options.graph)
    dumps = read_full_turtle(spark, options.dumps, _build_vocabulary(options))
    merge_dumps(graph, dumps, dict(options.map), options.output).orderBy("p").show(
        truncate=False
    )


def _inventory(options: argparse.Namespace) -> None:
    build_inventory(get_session(), options.root).write.parquet(options.output)


def _query(options: argparse.Namespace) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"there is no query {options.name!r}; the command 'list' names them"
        )
    files_dir = options.output and f"{options.output}/files"
    optional_args = {"output": files_dir, "vocabulary": _build_vocabulary(options)}
    kwargs = {
        name: optional_args[name]
        for name in optional_args.keys() & inspect.signature(query).parameters
    }
    result = query(get_session(), options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(f"{options.output}/result")
    else:
        result.show(truncate=80)


def _follow(options: argparse.Namespace) -> None:
    corpus = Corpus(get_session(), options.data_dir, _build_vocabulary(options))
    FEEDS[options.name].start(
        corpus, options.output, options.interval
    ).awaitTermination()


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _store(spark: SparkSession, options: argparse.Namespace) -> FileStore:
    layout = _apply_overrides(LAYOUT, [*options.layout, f"root={options.root}"])
    listing = options.listing and read_parquet(
        spark, SCHEMAS["store_entries"], options.listing
    )
    full_turtle = () if options.full_turtle is None else options.full_turtle or INPUTS
    return FileStore(spark, layout, _build_vocabulary(options), listing, full_turtle)


def _service(spark: SparkSession, options: argparse.Namespace) -> Service:
    service_kwargs = {
        name: value
        for name in ("base_url", "max_in_flight", "max_tries", "pause_seconds")
        if (value := getattr(options, name)) is not None
    }
    if options.replay:
        request_log = read_parquet(spark, SCHEMAS["lookup_attempts"], options.replay)
        return make_replay_service(request_log, **service_kwargs)
    if options.client:
        return Service(pkgutil.resolve_name(options.client), **service_kwargs)
    if not options.base_url:
        raise ValueError(
            "say how to reach the service: --base-url, --client or --replay"
        )
    return Service(http_get, **service_kwargs)


def _build_vocabulary(options: argparse.Namespace) -> Vocabulary:
    defaults = PUBLIC_VOCABULARY if options.public_namespaces else VOCABULARY
    return _apply_overrides(defaults, options.namespace)


def _apply_overrides[Settings](
    defaults: Settings, assignments: Sequence[str]
) -> Settings:
    """Return a copy of the dataclass ``defaults`` with each ``name=value`` override applied."""
    field_names = [field.name for field in dataclasses.fields(defaults)]
    overrides = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in field_names or not value:
            raise ValueError(
                f"{assignment!r} is not NAME=VALUE for one of {', '.join(field_names)}"
            )
        overrides[name] = value
    return dataclasses.replace(defaults, **overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripleloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    build = add_command(
        "build", _build, "publish the class graphs of a release, or finish doing so"
    )
    build.add_argument(
        "--cache", help="a folder of replies that builds share, to ask only once"
    )
    build.add_argument(
        "--manifest", help="a delivered one, in a folder named as its release"
    )
    build.add_argument(
        "--strict", action="store_true", help="refuse bad input and empty graphs"
    )
    _add_build_options(build)

    update = add_command(
        "update", _update, "move a table of the class graphs to a release"
    )
    update.add_argument("--table", required=True, help="the table's folder")
    _add_build_options(update)

    load = add_command("load", _load, "add RDF files to a triple table")
    load.add_argument("--table", required=True, help="the table's folder")
    load.add_argument(
        "--ntriples", nargs="+", default=[], metavar="PATH", help="files or folders"
    )
    load.add_argument(
        "--turtle", nargs="+", default=[], metavar="PATH", help="files or folders"
    )
    load.add_argument("--replace", action="store_true", help="load known files anew")
    _add_namespace_options(load)

    merge = add_command("merge", _merge, "merge a partner's Turtle dumps into a graph")
    merge.add_argument(
        "--graph", nargs="+", required=True, metavar="TABLE", help="triple tables"
    )
    merge.add_argument(
        "--dumps", nargs="+", required=True, metavar="PATH", help="files or folders"
    )
    merge.add_argument(
        "--map",
        nargs=2,
        action="append",
        default=[],
        metavar="IRI",
        help="a namespace and ours",
    )
    merge.add_argument(
        "--output", required=True, help="a new folder for the merged table"
    )
    _add_namespace_options(merge)

    inventory = add_command(
        "inventory", _inventory, "list a store's files and folders in a table"
    )
    inventory.add_argument(
        "--root", required=True, help="the folder that holds the categories"
    )
    inventory.add_argument("--output", required=True, help="a new folder for the table")

    query = add_command("query", _query, "run a query on a folder of Parquet tables")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--output", help="a new folder for the result; else it is previewed"
    )
    _add_namespace_options(query)

    follow = add_command(
        "follow", _follow, "keep a table current while new Parquet files arrive"
    )
    follow.add_argument("name", choices=FEEDS)
    follow.add_argument("--data-dir", required=True)
    follow.add_argument(
        "--output", required=True, help="the folder for table and checkpoint"
    )
    follow.add_argument(
        "--interval", help="such as '1 minute'; else it ends when it has caught up"
    )
    _add_namespace_options(follow)

    add_command("list", _list, "name the queries")
    return parser


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    store = parser.add_argument_group("the store")
    store.add_argument(
        "--root", required=True, help="the folder that holds the categories"
    )
    store.add_argument("--release", help="the mention release (default: the newest)")
    store.add_argument(
        "--key-release", help="the release of the key dumps (default: the newest)"
    )
    store.add_argument("--listing", help="a Parquet inventory to find releases in")
    store.add_argument(
        "--link-predicate",
        action="append",
        metavar="NAME",
        help="from a key to its compound",
    )
    store.add_argument(
        "--layout",
        action="append",
        default=[],
        metavar="FIELD=NAME",
        help="rename a folder",
    )
    store.add_argument(
        "--full-turtle",
        nargs="*",
        choices=INPUTS,
        help="read these, or all, by the whole grammar",
    )
    _add_namespace_options(store)

    service = parser.add_argument_group("the classification service")
    service.add_argument("--base-url", help="the address before '<key>.json'")
    client = service.add_mutually_exclusive_group()
    client.add_argument(
        "--client", metavar="MODULE:FUNCTION", help="ask through this function"
    )
    client.add_argument(
        "--replay", metavar="LOG", help="answer from this Parquet request log"
    )
    service.add_argument(
        "--max-in-flight", type=int, help=f"default: {Service.max_in_flight}"
    )
    service.add_argument("--max-tries", type=int, help=f"default: {Service.max_tries}")
    service.add_argument(
        "--pause-seconds", type=float, help=f"default: {Service.pause_seconds}"
    )


def _add_namespace_options(parser) -> None:
    parser.add_argument(
        "--public-namespaces",
        action="store_true",
        help="use those of the W3C, PubChem and OBO",
    )
    parser.add_argument(
        "--namespace",
        action="append",
        default=[],
        metavar="PREFIX=IRI",
        help="rebind a prefix",
    )
