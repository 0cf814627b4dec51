"""Tests for reading the corpus tables."""

import pytest

from marketflow.llm.corpus import read_documents
from tests.llm.support import make_documents, random_text
from tests.support import get_query_plan


@pytest.mark.parametrize("files", [1, 4])
def test_read_documents_repartitions_only_when_too_few_files(spark, data_dir, files):
    docs_df = make_documents(spark, [random_text(2000, seed) for seed in range(100)])
    docs_df.repartition(files).write.parquet(f"{data_dir}/documents.parquet")
    result_df = read_documents(spark, data_dir)
    assert ("Exchange" in get_query_plan(result_df)) == (
        files == 1 and spark.sparkContext.defaultParallelism > 2
    )
    assert result_df.count() == 100
