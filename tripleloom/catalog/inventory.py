"""Build the file listing used by catalog jobs by scanning a store's file system."""

from __future__ import annotations

from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    substr,
    when,
)

from tripleloom import files
from tripleloom.workspace import materialize

_LISTING_SCHEMA = (
    "path string, length long, modificationTime timestamp, is_folder boolean"
)
# Glob patterns for category, database and release directories.
_FOLDER_PATTERNS = ("*", "*/*", "*/*/*")


def build_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List the files and directories under ``root`` without opening any file.

    Returns ``entry_path``, ``is_dir``, ``size_bytes`` and ``modified_at``. Object stores have no
    directory modification times, so a directory uses that of its latest file, falling back to its
    own. Names starting with ``.`` or ``_`` are excluded, as are directories within a release that
    contain no files.
    """
    file_system, hadoop_path = files.resolve_hadoop_path(spark, root)
    qualified_root = file_system.makeQualified(hadoop_path).toString().rstrip("/")
    relative_path = substr("path", lit(len(qualified_root) + 2))
    segments = split(relative_path, "/")
    mtime = col("modificationTime")
    entry_path = concat_ws(
        "/", lit(root.rstrip("/")), F.slice(segments, 1, col("depth"))
    )
    is_dir = col("is_folder") | (col("depth") < size(segments))
    return (
        _found(spark, root)
        .filter(~relative_path.rlike("(?:^|/)[._]"))
        .withColumn("depth", explode(sequence(lit(1), size(segments))))
        .groupBy(entry_path.alias("entry_path"), is_dir.alias("is_dir"))
        .agg(
            F.max(when(~is_dir, col("length"))).alias("size_bytes"),
            coalesce(F.max(when(~col("is_folder"), mtime)), F.max(mtime)).alias(
                "modified_at"
            ),
        )
    )


def _found(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` and the directories down to the release level.

    Spark's scan skips empty files and directories, so only those need individual status calls.
    """
    scan = spark.read.load(
        files.escape_glob(root), "binaryFile", recursiveFileLookup=True
    )
    scanned = materialize(
        scan.drop("content").withColumn("is_folder", lit(False)), "files"
    )
    listed = spark.createDataFrame(
        [(unquote(uri),) for uri in scan.inputFiles()], "path string"
    )
    normalized_path = regexp_replace("path", r"^(\w+):///", "$1:/").alias("path")
    empty_files = listed.select(normalized_path).join(scanned, "path", "left_anti")
    patterns = [files.escape_glob(row.path) for row in empty_files.toLocalIterator()]
    patterns += [f"{files.escape_glob(root)}/{pattern}" for pattern in _FOLDER_PATTERNS]
    skipped_entries = []
    for pattern in patterns:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, pattern)
        for status in file_system.globStatus(hadoop_path) or []:
            mtime = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
            path = status.getPath().toString()
            skipped_entries.append((path, status.getLen(), mtime, status.isDirectory()))
    return scanned.unionByName(spark.createDataFrame(skipped_entries, _LISTING_SCHEMA))
