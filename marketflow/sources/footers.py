"""Parquet aggregate pushdown: compute aggregates from footer statistics without scanning rows."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.frames import bounds


def build_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that computes unfiltered count, min and max aggregates from Parquet footers."""
    session = spark.newSession()
    # Only the DataSource V2 Parquet reader supports aggregate pushdown.
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def read_column_bounds(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame], column: str
) -> tuple[int, int] | tuple[None, None]:
    """Return the min and max of an integer column in the Parquet table that `read_fn` loads in a given session.

    `read_fn` must use the exact schema of every file, because Spark looks up footer statistics by column position.
    """
    try:
        return bounds(read_fn(build_aggregate_pushdown_session(spark)), column)
    except (Py4JJavaError, PySparkException) as error:
        if "No min/max found" not in str(error):
            raise
    # Fall back to a scan: a file where the column is all null has no min/max statistics, so pushdown fails.
    return bounds(read_fn(spark), column)
