"""Apply one operator to the tables of a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tripleloom import files
from tripleloom.llm import queries
from tripleloom.session import get_session
from tripleloom.workspace import scratch_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from `queries`. Exit with status 2 on invalid arguments or if the output exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = get_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_tables(spark):
        args.query(spark, args.data_dir).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripleloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            doc = inspect.getdoc(query)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.add_argument(
                "--data-dir", required=True, help="the folder of the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    main()
