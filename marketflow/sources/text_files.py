"""Readers for text file inputs. Each returns the same columns as the corresponding input table."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.frames import aggregate, with_columns
from marketflow.sources.inputs import read_table

# The columns of a downloaded price file, whose header is Date,Price,Open,High,Low,Vol.,Change %.
_RAW_PRICE_COLUMNS = (
    "date_text",
    "price_text",
    "open_text",
    "high_text",
    "low_text",
    "volume_text",
    "change_text",
)

# A price file is named `<ticker>.csv` or `<ticker> Historical Data.csv`.
_TICKER_PATH_PATTERN = r"([^/]+?)(?: Historical Data)?\.csv$"

_FILE_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def read_watchlist(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Read the watchlist from a CSV file with a `Ticker` header (BOM optional), defaulting to the input table."""
    if csv_path is None:
        return read_table(spark, data_dir, "watchlist")
    return spark.read.csv(csv_path, header=True).selectExpr("Ticker AS ticker")


def read_price_history(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read raw daily prices recursively from CSV files named by ticker, defaulting to the input table.

    `line_id` numbers a ticker's lines across all its files. Lines are numbered within each file split, then offset
    by the line count of the preceding splits.
    """
    if csv_dir is None:
        return read_table(spark, data_dir, "price_history")
    schema = ", ".join(f"{column} STRING" for column in _RAW_PRICE_COLUMNS)
    lines_df = with_columns(
        spark.read.csv(
            csv_dir,
            schema,
            header=True,
            recursiveFileLookup=True,
            pathGlobFilter="*.csv",
        ),
        file_path=_FILE_PATH_EXPR,
        piece="_metadata.file_block_start",
        as_read="monotonically_increasing_id()",
    )
    split_counts_df = aggregate(lines_df, ["file_path", "piece"], lines="count(*)")
    splits_df = with_columns(
        split_counts_df, ticker=f"regexp_extract(file_path, r'{_TICKER_PATH_PATTERN}')"
    )
    offsets_df = with_columns(
        splits_df,
        earlier="sum(lines) OVER (PARTITION BY ticker ORDER BY file_path, piece) - lines",
    )
    line_id_expr = "earlier + row_number() OVER (PARTITION BY file_path, piece ORDER BY as_read) AS line_id"
    return lines_df.join(offsets_df, ["file_path", "piece"]).selectExpr(
        line_id_expr, "ticker", *_RAW_PRICE_COLUMNS
    )


def read_trial_files(
    spark: SparkSession, data_dir: str, tuning_dir: str | None = None
) -> DataFrame:
    """Read hyperparameter trial files (single- or multi-line JSON) recursively, defaulting to the input table."""
    if tuning_dir is None:
        return read_table(spark, data_dir, "trial_files")
    files_df = spark.read.text(
        tuning_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return files_df.selectExpr(f"{_FILE_PATH_EXPR} AS file_path", "value AS content")
