"""Tick topic consumers that maintain per-ticker state across micro-batches.

State is stored in tables committed atomically with the output. Each batch is therefore a regular Spark job that can
split a skewed ticker across tasks, whereas a per-key stateful function would send all its ticks to a single task.
"""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.marks import latest_times
from marketflow.operators.rolling import AVERAGE_LOOKBACK, with_moving_averages
from marketflow.operators.running import with_watermarks
from marketflow.operators.series import Series
from marketflow.operators.ticks import KEYED_TICK_VALIDATOR, TickValidator
from marketflow.sources.inputs import read_table, stream_ticks
from marketflow.sources.store import Commit, Store
from marketflow.streaming.runner import consume_ticks
from marketflow.tables.staging import MARKS, advance_marks

_CLOSE_TICK_VALIDATOR = TickValidator((*KEYED_TICK_VALIDATOR.required, "Close"))

_WATERMARKED_TICK_SCHEMA = "msg_offset BIGINT, ticker STRING, bar_time TIMESTAMP_NTZ, mark_before TIMESTAMP_NTZ, accepted BOOLEAN"
_CLOSE_SCHEMA = (
    "ticker STRING, bar_time TIMESTAMP_NTZ, msg_offset BIGINT, close_price DOUBLE"
)


def late_tick_filter_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Resume from the stored watermarks and route ticks to `accepted_ticks`, or `skipped_ticks` if late or replayed."""
    store = Store.for_job(spark, "late_tick_filter_stream", output_dir)
    watermarks_df = read_table(spark, data_dir, MARKS, optional=True)
    store.create(
        accepted_ticks=_WATERMARKED_TICK_SCHEMA,
        skipped_ticks=_WATERMARKED_TICK_SCHEMA,
        **{MARKS: watermarks_df},
    )

    def route_ticks(commit: Commit, ticks_df: DataFrame) -> None:
        flagged_df = advance_marks(
            commit, ticks_df.selectExpr("msg_offset", "ticker", "bar_time")
        )
        commit.append("accepted_ticks", flagged_df.where("accepted"))
        commit.append("skipped_ticks", flagged_df.where("NOT accepted"))

    consume_ticks(
        stream_ticks(spark, data_dir),
        store,
        "late_ticks",
        KEYED_TICK_VALIDATOR,
        route_ticks,
        every,
    )
    return store.read("accepted_ticks").unionByName(store.read("skipped_ticks"))


def moving_averages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the 30- and 90-bar moving averages for each tick newer than all previous ticks for its ticker.

    Each ticker's last 89 closes are stored in `recent_closes` as the lookback for the next batch.
    """
    store = Store.for_job(spark, "moving_averages_stream", output_dir)

    def append_averages(commit: Commit, ticks_df: DataFrame) -> None:
        recent_df = store.read("recent_closes", if_absent=_CLOSE_SCHEMA)
        accepted_df = with_watermarks(
            ticks_df.selectExpr(*recent_df.columns), latest_times(recent_df)
        ).where("accepted")
        closes_df = commit.cache(
            accepted_df.drop("mark_before").unionByName(
                recent_df, allowMissingColumns=True
            )
        )
        series = Series.of(
            closes_df,
            ["msg_offset", "close_price", "accepted"],
            AVERAGE_LOOKBACK,
            arrival="msg_offset",
        )
        averages_df = commit.cache(with_moving_averages(series).rows())
        commit.append(
            "moving_averages",
            averages_df.where("accepted").selectExpr(
                *recent_df.columns, "ma30", "ma90"
            ),
        )
        commit.replace(
            "recent_closes",
            averages_df.where(f"row_no > n - {AVERAGE_LOOKBACK}").selectExpr(
                *recent_df.columns
            ),
        )

    consume_ticks(
        stream_ticks(spark, data_dir),
        store,
        "averages",
        _CLOSE_TICK_VALIDATOR,
        append_averages,
        every,
    )
    return store.read(
        "moving_averages", if_absent=f"{_CLOSE_SCHEMA}, ma30 DOUBLE, ma90 DOUBLE"
    )
