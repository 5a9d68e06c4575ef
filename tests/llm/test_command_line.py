"""Tests that the CLI writes job output and refuses to overwrite existing output."""

from __future__ import annotations

import pytest

from tests.llm.corpus import documents
from tripleloom.llm.__main__ import main


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    docs = documents(spark, ["So, the sky is BLUE.", "the sky is grey", None])
    items = spark.createDataFrame(
        [("quiz-1", "The sky is blue")], "item_id string, text string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    output_path = f"{tmp_path}/hits"
    argv = [
        "benchmark_contamination",
        "--data-dir",
        str(tmp_path),
        "--output",
        output_path,
    ]
    main(argv)
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == 2
    hits_df = spark.read.parquet(output_path).select("doc_id", "n_hit")
    assert dict(hits_df.collect()) == {0: 4, 1: 0, 2: 0}
