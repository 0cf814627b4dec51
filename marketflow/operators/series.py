"""Per-ticker time series, partitioned into blocks so that no series has to fit in a single task.

A ticker with at most one block of rows is not split. Longer ones are split at day boundaries using a small table of
daily bar counts. Each block also includes the preceding days as overlap, so windows over a block match windows over
the full series. In both cases, a single shuffle handles sorting, deduplication and all window functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import deduplicate_by_key
from marketflow.operators.skew import broadcast_if_small, find_skewed_keys
from marketflow.schemas import TIME_KEY
from marketflow.session import block_rows, checkpoint

# Window specification for one block in time order, for use in `OVER (...)`.
BLOCK_WINDOW = "PARTITION BY ticker, block ORDER BY bar_time"

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Series:
    """Time series for all tickers, with one row per ticker and timestamp.

    Besides `ticker`, `bar_time` and the value columns, each row has `row_no` (1-based), `n` (the series length),
    `block` and `borrowed` (true for overlap rows). `whole` holds the single-block tickers. `split` holds the skewed
    tickers, if any, each with at most `most_rows` rows.
    """

    whole: DataFrame
    split: DataFrame | None
    block_rows: int
    most_rows: int

    @classmethod
    def of(
        cls,
        bars: DataFrame,
        value_cols: Sequence[str] = ("close_price",),
        lookback: int | Callable[[int], int] = 0,
        arrival: str = "bar_id",
        bar_times: DataFrame | None = None,
        size: int | None = None,
    ) -> "Series":
        """Build a series from bars with a non-null ticker and timestamp, keeping the lowest `arrival` among duplicates.

        `lookback` is the number of preceding rows that windows need, or a function of the maximum series length.
        `bar_times` can supply the same tickers and timestamps as `bars` from a source that is cheaper to count.
        `size` overrides the session's rows per block, for computations whose result depends on the block size.
        """
        bars = bars.where("ticker IS NOT NULL AND bar_time IS NOT NULL")
        bars = bars.selectExpr(
            "ticker", "bar_time", f"{arrival} AS arrival", *value_cols
        )
        bar_times = bars if bar_times is None else bar_times
        size = size or block_rows(bars.sparkSession)
        skewed_tickers = find_skewed_keys(bar_times, "ticker", size)
        if skewed_tickers is None:
            return cls(_as_single_block(bars), None, size, 0)
        unskewed_df, skewed_df = skewed_tickers.split(bars)
        lookback_rows = (
            lookback(skewed_tickers.most_rows) if callable(lookback) else lookback
        )
        day_blocks = checkpoint(
            _assign_days_to_blocks(
                bar_times.where(skewed_tickers.condition), size, lookback_rows
            )
        )
        return cls(
            _as_single_block(unskewed_df),
            _split_into_blocks(skewed_df, day_blocks, size),
            size,
            skewed_tickers.most_rows,
        )

    @classmethod
    def of_closes(
        cls,
        bars: DataFrame,
        lookback: int | Callable[[int], int] = 0,
        size: int | None = None,
    ) -> "Series":
        """Build a series of non-null close prices across all timeframes."""
        return cls.of(
            bars.where("close_price IS NOT NULL"), lookback=lookback, size=size
        )

    @property
    def most_blocks(self) -> int:
        """Upper bound on the number of blocks per skewed ticker."""
        return -(-self.most_rows // self.block_rows)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation that is row-wise or uses `BLOCK_WINDOW` windows within the lookback."""
        return replace(
            self,
            whole=func(self.whole),
            split=None if self.split is None else func(self.split),
        )

    def where(self, condition: str) -> "Series":
        """Filter each series to a range. Row numbers are preserved, and windows see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: str) -> "Series":
        """Add columns from SQL expressions, which may use `BLOCK_WINDOW`."""
        exprs = [f"{sql} AS {name}" for name, sql in columns.items()]
        return self.transform(lambda df: df.selectExpr("*", *exprs))

    def join_blocks(self, df: DataFrame, per_ticker: DataFrame) -> DataFrame:
        """Join rows that have a `block` to a table with `ticker` and `n`, replicating it per block to avoid skew."""
        replicated = with_columns(
            per_ticker, block=f"explode(sequence(0L, (n - 1) DIV {self.block_rows}))"
        )
        return df.join(replicated.drop("n"), ["ticker", "block"])

    def aggregate(self, **measures: str) -> DataFrame:
        """Return one row per ticker with the named SQL aggregates."""
        return self.transform(
            lambda df: aggregate(df.where("NOT borrowed"), ["ticker"], **measures)
        ).union()

    def rows(self) -> DataFrame:
        """Return all rows, excluding overlap rows."""
        return self.union().where("NOT borrowed")

    def union(self) -> DataFrame:
        """Return the union of single-block and skewed tickers, including overlap rows."""
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def _as_single_block(bars: DataFrame) -> DataFrame:
    ticker_window = "PARTITION BY ticker ORDER BY bar_time"
    return _deduplicate_bars(bars, ticker_window).selectExpr(
        "*",
        f"BIGINT(row_number() OVER ({ticker_window})) AS row_no",
        f"count(*) OVER ({ticker_window} {_UNBOUNDED_FRAME}) AS n",
        "0L AS block",
        "false AS borrowed",
    )


def _assign_days_to_blocks(bar_times: DataFrame, size: int, lookback: int) -> DataFrame:
    """Return one row per ticker, day and `block`, including overlap, with the block's row offset in `before_block`.

    A day's primary block is the one containing its first row. A day has at most 86,400 rows, one per second.
    """
    day_window = "PARTITION BY ticker ORDER BY day"
    block_partition = "PARTITION BY ticker, block"
    dated = with_columns(bar_times, day="DATE(bar_time)")
    daily_counts = with_columns(
        aggregate(
            dated, ["ticker", "day"], copies="count(*)", bars="count(DISTINCT bar_time)"
        ),
        before_day=f"sum(bars) OVER ({day_window} ROWS UNBOUNDED PRECEDING) - bars",
        n=f"sum(bars) OVER ({day_window} {_UNBOUNDED_FRAME})",
    )
    primary_block = f"before_day DIV {size}"
    last_block = f"(before_day + bars - 1 + {lookback}) DIV {size}"
    return with_columns(
        with_columns(
            daily_counts, block=f"explode(sequence({primary_block}, {last_block}))"
        ),
        borrowed=f"block > {primary_block}",
        before_block=f"min(before_day) OVER ({block_partition})",
        repeats_in_block=f"sum(copies - bars) OVER ({block_partition})",
        owns_a_day=f"any(block = {primary_block}) OVER ({block_partition})",
    ).where("owns_a_day")


def _split_into_blocks(bars: DataFrame, day_blocks: DataFrame, size: int) -> DataFrame:
    if not day_blocks.where(f"repeats_in_block > {size}").isEmpty():
        # This many duplicates would overload a block, so deduplicate first in a separate shuffle.
        bars = deduplicate_by_key(bars, TIME_KEY, "arrival")
    block_lookup = broadcast_if_small(
        day_blocks.select("ticker", "day", "block", "borrowed", "before_block", "n")
    )
    blocks = (
        with_columns(bars, day="DATE(bar_time)")
        .join(block_lookup, ["ticker", "day"])
        .drop("day")
    )
    return _deduplicate_bars(blocks, BLOCK_WINDOW).selectExpr(
        "* EXCEPT (before_block)",
        f"before_block + row_number() OVER ({BLOCK_WINDOW}) AS row_no",
    )


def _deduplicate_bars(bars: DataFrame, window: str) -> DataFrame:
    flagged = bars.selectExpr(
        "*", f"bar_time <=> lag(bar_time) OVER ({window}, arrival) AS repeated"
    )
    return flagged.where("NOT repeated").drop("arrival", "repeated")
