"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.llm.corpus import SCHEMAS

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row_key",
    "ROW_KEY_",
    "salt",
    "fields",
    "removed",
    "lines",
    "line",
    "words",
    "row",
    "leaf",
    "cut",
)
INTERNAL_COLUMN_NAMES += (
    "node",
    "digest",
    "value",
    "parts",
    "found",
    "judged",
    "ids",
    "i",
    "a.b c",
)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **common_fields
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        "documents",
        (
            dict(doc_id=doc_id, text=text, **common_fields)
            for doc_id, text in enumerate(texts)
        ),
    )


def random_text(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words of two to seven letters."""
    rng = np.random.default_rng(seed)
    char_matrix = rng.choice(list(alphabet), (num_words, 7))
    return " ".join(
        "".join(chars[:length])
        for chars, length in zip(char_matrix, rng.integers(2, 8, num_words))
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create ten rows: null, empty, blank and very long text, duplicate rows and IDs, a null ID, and an all-null row."""
    duplicate_row = dict(
        doc_id=5, text=random_text(60, 5), lang="en", source="src1", n_chars=1
    )
    rows = [
        dict(doc_id=1),
        dict(doc_id=2, text=""),
        dict(doc_id=3, text=" \n\t\r\n"),
        dict(
            doc_id=4,
            text=f"{random_text(60_000, 4)}\n{'x' * 200_000}",
            lang="en",
            source="src1",
        ),
        duplicate_row,
        duplicate_row,
        dict(doc_id=6, text=random_text(60, 6), lang="de"),
        dict(doc_id=6, text=f"{random_text(60, 7)} \0 😀 İ", source="src2"),
        dict(text=random_text(60, 8)),
        {},
    ]
    return with_internal_column_names(table(spark, "documents", rows))


def with_internal_column_names(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that the columns added by `with_internal_column_names` are present and unchanged."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def collect_dicts(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts, ordered by `sort_key` with nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()
