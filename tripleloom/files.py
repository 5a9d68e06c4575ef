"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_dir: bool
    modified_ms: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, directory: str) -> list[Entry]:
    """List ``directory`` non-recursively. Return an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.isDirectory(hadoop_path):
        return []
    return [
        Entry(
            status.getPath().getName(),
            status.isDirectory(),
            status.getModificationTime(),
        )
        for status in file_system.listStatus(hadoop_path)
    ]


def iter_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names in ``directory`` in descending order, fetching each lazily from the JVM."""
    file_system, pattern = resolve_hadoop_path(spark, f"{escape_glob(directory)}/*")
    sorted_statuses = file_system.globStatus(pattern) or []
    for index in reversed(range(len(sorted_statuses))):
        yield sorted_statuses[index].getPath().getName()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a single UTF-8 file, creating its parent directory if needed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers expand wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
