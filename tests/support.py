"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.lookup.client import Reply, Request
from tripleloom.sources.tables import LINE_SCHEMA, SCHEMAS
from tripleloom.vocabulary import VOCABULARY

iri = VOCABULARY.iri
START = datetime(2024, 5, 6, tzinfo=UTC)

# Force large-table query plans on small inputs: shuffle joins and multiple partitions throughout.
AS_IF_LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `START`."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples. ``schema`` is a DDL string or a known table name."""
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, record)) for record in records], fields
    )


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_tables(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, texts: Mapping[str, str]) -> None:
    """Write each text to its relative path under ``directory``."""
    for name, text in texts.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode("utf-8"))


def read_output_lines(directory: Path) -> list[str]:
    """Return the sorted lines of the part files in ``directory``."""
    texts = [part.read_bytes().decode("utf-8") for part in directory.glob("part-*")]
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def make_line_rows(texts: Mapping[str, str]) -> list[tuple]:
    """Split file contents into (path, line number, line) rows."""
    return [
        (path, line_no, line)
        for path, text in texts.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def create_lines_df(spark: SparkSession, texts: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with one row per line of the given files, in reverse order."""
    return table(spark, LINE_SCHEMA, make_line_rows(texts)[::-1])


def answer(
    direct_parent: str | None = None, *alternatives: str, superclass: str | None = None
) -> str:
    """Build a JSON lookup response body with the given class IDs."""
    return json.dumps(
        {
            "superclass": superclass and {"chemont_id": superclass},
            "direct_parent": direct_parent and {"chemont_id": direct_parent},
            "alternative_parents": [
                {"chemont_id": class_id} for class_id in alternatives
            ],
        }
    )


def make_attempt_row(
    attempt_id: int,
    inchikey: str,
    seconds: float,
    status: int | None = 500,
    body: str | None = None,
    error_text: str | None = None,
    latency_ms: int | None = 100,
) -> tuple:
    """Build a request log row for an attempt made ``seconds`` after `START`."""
    return (
        attempt_id,
        inchikey,
        timestamp_at(seconds),
        timestamp_at(seconds),
        latency_ms,
        status,
        error_text,
        body,
    )


class ScriptedClient:
    """Fake client that returns scripted responses in order per key and logs requests to a file."""

    def __init__(self, log_dir: Path, responses_by_key: Mapping[str, list[Reply]]):
        log_dir.mkdir(parents=True, exist_ok=True)
        self._notes = log_dir / "requests.txt"
        self._notes.touch()
        self._script = responses_by_key

    def __call__(self, request: Request) -> Reply:
        with self._notes.open("a") as log_file:
            log_file.write(f"{request.inchikey} {request.try_no}\n")
        responses = self._script[request.inchikey]
        return responses[min(request.try_no, len(responses)) - 1]

    def requests(self) -> list[tuple[str, int]]:
        """Return the sorted (key, attempt number) pairs of all logged requests."""
        entries = [line.split() for line in self._notes.read_text().splitlines()]
        return sorted((key, int(try_no)) for key, try_no in entries)


@contextmanager
def duckdb_over(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield an in-process DuckDB connection with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally limited to ``columns``. Row order is not guaranteed."""
    return _to_tuples(df.toArrow(), columns or df.columns)


def count_scanned_rows(spark: SparkSession, query: Callable[[], DataFrame]) -> int:
    """Run a query and return the total number of rows output by its scan nodes."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = query()
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [scans.apply(i).metrics() for i in range(scans.size())]
    return sum(metrics.apply("numOutputRows").value() for metrics in scan_metrics)


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's ``rows_read`` and ``bytes_shuffled``, populated on exit."""
    context = spark.sparkContext._jsc.sc()

    def get_stages_after(last_id: int) -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        newest_first = (stages.apply(i) for i in range(stages.size()))
        return takewhile(lambda stage: stage.stageId() > last_id, newest_first)

    metrics = Counter()
    last_id = next((stage.stageId() for stage in get_stages_after(-1)), -1)
    yield metrics
    for stage in get_stages_after(last_id):
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    _assert_rows_approx_equal(
        collect_rows(df), [tuple(map(_normalize_value, record)) for record in expected]
    )


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that ``df`` matches a DuckDB query's columns and rows, and return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    assert sorted(df.columns) == sorted(expected.column_names)
    _assert_rows_approx_equal(collect_rows(df), _to_tuples(expected, df.columns))
    return expected.num_rows


def _to_tuples(values: pa.Table, columns: Iterable[str]) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[values[name].to_pylist() for name in columns])
    ]


def _normalize_value(value):
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _assert_rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Match rows on their non-float values, then compare floats within a rounding tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple("float" if isinstance(value, float) else value for value in row)

    actual_counts, expected_counts = (
        Counter(map(mask_floats, rows)) for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"

    floats_by_key: dict[tuple, list] = {}
    for side, rows in enumerate((actual, expected)):
        for row in rows:
            row_floats = [value for value in row if isinstance(value, float)]
            floats_by_key.setdefault(mask_floats(row), ([], []))[side].append(
                row_floats
            )
    for key, (left, right) in floats_by_key.items():
        for actual_floats, expected_floats in zip(sorted(left), sorted(right)):
            is_close = [
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
                for a, b in zip(actual_floats, expected_floats)
            ]
            assert all(
                is_close
            ), f"{key}: {actual_floats} differs from {expected_floats}"
