"""Corpus table schemas and readers, and expressions shared by the operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, expr, xxhash64

from marketflow.operators.frames import unique_column_name
from marketflow.operators.skew import estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

# Spark's minimum file split size is _SPLIT_BYTES, but text processing is costly enough for one task per _TASK_BYTES.
_SPLIT_BYTES = 4 << 20
_TASK_BYTES = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the input files are too few and too small to use half the cores."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = estimate_size_bytes(docs)
    n_partitions = min(spark.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES)
    if n_partitions > 2 * math.ceil(
        size_bytes / _SPLIT_BYTES
    ) and n_partitions > 2 * len(docs.inputFiles()):
        return docs.repartition(n_partitions, "doc_id")
    return docs


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether a document is in `fold`, using the CRC-32 of its id as a string. Null ids are always held out."""
    return expr(f"coalesce(crc32(STRING(doc_id)) % {n_folds} = {fold}, true)")


def row_key(*extra_columns: str) -> Column:
    """Build a compact, non-null key for joining results back to documents. It distinguishes texts that share an id."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64("text", *extra_columns))
    )


def split_words(text: str) -> str:
    """Split text into words on ASCII whitespace, returning an empty array for null input."""
    return rf"array_remove(split(coalesce({text}, ''), r'\s+'), '')"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the expression `body`. Spark evaluates `value` once, even if a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct is wrapped in a generator so that Spark does not recompute it for each reference in a downstream filter.
    """
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
