"""Publish vendor quotes for the watchlist tickers to the tick topic."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from marketflow.functions.times import in_period, time_literal
from marketflow.operators.marks import (
    latest_times,
    get_resume_points,
    upsert_watermarks,
    get_watchlist_tickers,
)
from marketflow.operators.quotes import (
    INTRADAY_TIMEFRAMES,
    filter_due_quotes,
    finest_latest_times,
)
from marketflow.operators.ticks import with_tick_message
from marketflow.session import kept_on_disk
from marketflow.sources.inputs import TICK_TOPIC, read_table
from marketflow.sources.store import Store
from marketflow.sources.text_files import read_watchlist
from marketflow.sources.topics import Topic
from marketflow.tables.staging import MARKS


class QuotePublisher:
    """Publishes quotes incrementally, starting from each ticker's stored watermark.

    Watermarks are derived from the published messages and updated only after those are in the topic. If a run fails
    between the two steps, the retry finds its messages under the same label, so nothing is lost or duplicated.
    """

    def __init__(self, store: Store, data_dir: str, watchlist_csv: str | None = None):
        self.store = store
        self.topic = Topic.of(store, TICK_TOPIC)
        self.watchlist = read_watchlist(store.spark, data_dir, watchlist_csv)
        self._quotes = read_table(store.spark, data_dir, "quote_bars")

    def backfill(self, now: datetime, once: bool = False) -> DataFrame:
        """Publish and return daily bars since the watermarks. `once` makes the call idempotent for a given `now`."""
        due_quotes = self._since_marks("history_start", ["1d"], now)
        return self._publish_and_mark(
            "backfill", due_quotes, latest_times, now if once else None
        )

    def poll(self, now: datetime, once: bool = False) -> DataFrame:
        """Publish and return intraday bars (1h to 1m) since the watermarks. See `backfill` for `once`."""
        due_quotes = self._since_marks("intraday_start", INTRADAY_TIMEFRAMES, now)
        return self._publish_and_mark(
            "poll", due_quotes, finest_latest_times, now if once else None
        )

    def publish_day(self, day: date) -> DataFrame:
        """Publish and return daily bars from the watermarks up to `day`, plus all minute bars for that day."""
        minute_bars = self.between("1m", day, day + timedelta(days=1))
        daily_bars = self._since_marks("history_start", ["1d"], day)
        return self._publish_and_mark(
            f"day-{day}", daily_bars.unionByName(minute_bars), latest_times
        )

    def between(
        self, timeframe: str, start: date | datetime, end: date | datetime
    ) -> DataFrame:
        """Return the watchlist tickers' complete quotes for one timeframe and time range, ignoring watermarks."""
        start_times = get_watchlist_tickers(self.watchlist).selectExpr(
            "ticker", f"{time_literal(start)} AS start"
        )
        # Filter on the raw bar_time so the scan can skip files; the value coalesced with the date doesn't allow that.
        candidate_quotes = self._quotes.where(
            f"bar_time IS NULL OR {in_period('bar_time', start, end)}"
        )
        return filter_due_quotes(candidate_quotes, start_times, [timeframe], end)

    def publish(self, quotes: DataFrame, label: str) -> DataFrame:
        """Publish quotes as tick messages in `quote_id` order, without updating the watermarks."""
        # Persist when appending: the topic reads the quotes twice, to find their minimum id and then to write them.
        with kept_on_disk(quotes) if self.topic.exists() else nullcontext():
            return self.topic.publish(with_tick_message(quotes), "quote_id", label)

    def _since_marks(
        self, start_column: str, timeframes: Sequence[str], end: date | datetime
    ) -> DataFrame:
        start_times = get_resume_points(
            self.watchlist, self.store.read(MARKS), end
        ).selectExpr("ticker", f"{start_column} AS start")
        return filter_due_quotes(self._quotes, start_times, timeframes, end)

    def _publish_and_mark(
        self,
        step: str,
        quotes: DataFrame,
        watermark_fn: Callable[[DataFrame], DataFrame],
        run_time: datetime | None = None,
    ) -> DataFrame:
        run_id = (
            int(f"{run_time:%Y%m%d%H%M%S}")
            if run_time
            else self.store.counter(step) + 1
        )
        published = self.publish(quotes, f"{step}-{run_id}")
        if run_id > self.store.counter(step):
            with self.store.commit() as commit:
                commit.counters[step] = run_id
                commit.replace(
                    MARKS,
                    upsert_watermarks(self.store.read(MARKS), watermark_fn(published)),
                )
        return published
