"""End-to-end pipeline: load vendor quotes into staging and the star schema, then export model features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.frames import aggregate, with_columns
from marketflow.operators.keys import cluster_by
from marketflow.operators.quotes import INTRADAY_TIMEFRAMES
from marketflow.operators.skew import lookup_join
from marketflow.operators.ticks import INTERNAL_TICK_VALIDATOR, with_tick_message
from marketflow.plans.analysis.exports import star_averages
from marketflow.plans.ingestion.publisher import QuotePublisher
from marketflow.plans.ingestion.quotes import DEFAULT_NOW
from marketflow.plans.ingestion.staging import load_star_by_marks, publish_bars
from marketflow.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from marketflow.session import checkpoint
from marketflow.sources.store import Store
from marketflow.sources.topics import Topic
from marketflow.streaming.ticks import load_staging
from marketflow.tables.staging import Staging


def quotes_to_features_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    watchlist_csv: str | None = None,
) -> DataFrame:
    """Stage the quotes due at `now`, load the star schema from staging, and export it with moving averages as CSV.

    The star schema and its watermarks are stored under `star`, separate from the publisher's watermarks. `is_new`
    flags facts that came from quotes. Reruns with the same `now` are idempotent and only complete unfinished work.
    """
    store = Store.for_job(spark, "quotes_to_features_run", output_dir)
    staging = Staging(store, data_dir)
    publisher = QuotePublisher(store, data_dir, watchlist_csv)
    publisher.backfill(now, once=True)
    publisher.poll(now, once=True)
    load_staging(publisher.topic.stream(), staging, INTERNAL_TICK_VALIDATOR)

    existing_bars = staging.read().where("msg_offset IS NULL").dropna(subset=BAR_KEY)
    topic = publish_bars(existing_bars, store)
    _publish_new_bars(staging.inserted(), topic)
    star = load_star_by_marks(topic, Store(spark, f"{store.root}/star"))

    # Existing bars are published first, so a new bar only becomes a fact if it is later than all of its ticker's.
    last_stored_times = checkpoint(
        aggregate(existing_bars, ["ticker"], last_stored="max(bar_time)")
    )
    is_new = "coalesce(bar_time > last_stored, true) AS is_new"
    with star_averages(star) as averages:
        features = lookup_join(averages, last_stored_times, "ticker")
        export = features.selectExpr(
            "ticker", "bar_time", *BAR_VALUE_COLUMNS, is_new, "ma30", "ma90"
        )
        return store.save("moving_averages", export, form="csv")


def _publish_new_bars(bars: DataFrame, topic: Topic) -> None:
    """Publish bars not yet in the topic, ordered by timeframe (coarsest first) and then by time."""
    max_bar_id = topic.highest("bar_id")
    new_bars = bars if max_bar_id is None else bars.where(f"bar_id > {max_bar_id}L")
    ranked_bars = with_columns(
        new_bars, fineness=f"array_position(array{INTRADAY_TIMEFRAMES}, timeframe)"
    )
    sorted_bars = with_tick_message(
        cluster_by(ranked_bars, "fineness", "bar_time", "ticker")
    )
    messages = checkpoint(
        sorted_bars.selectExpr(
            "bar_id", "message", "monotonically_increasing_id() AS turn"
        )
    )
    if not messages.isEmpty():
        topic.publish(messages, "turn")
