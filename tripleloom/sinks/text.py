"""Write and read back directories of UTF-8 text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tripleloom import files


def write_lines(df: DataFrame, line: Column | str, output_dir: str) -> None:
    """Overwrite ``output_dir`` with one line per row. Each task writes one file."""
    df.select(line).write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        output_dir
    )


def read_output_lines(
    spark: SparkSession, output_dir: str, separator: str = "\n"
) -> DataFrame:
    """Read each line in ``output_dir`` as ``line_text``, splitting only on ``separator``."""
    return spark.read.text(files.escape_glob(output_dir), lineSep=separator).toDF(
        "line_text"
    )
