"""Registry of the jobs exposed by the CLI, in pipeline order."""

from marketflow.plans import upkeep
from marketflow.plans.analysis import bars, closes, daily, exports
from marketflow.plans.connectors import edits, extracts, replication
from marketflow.plans.forecasting import (
    baselines,
    features,
    forests,
    recurrent,
    sequences,
    trials,
)
from marketflow.plans.ingestion import audits, landing, platform, quotes, staging
from marketflow.plans.warehouse import cascade, loads, quality, reports
from marketflow.streaming import (
    changes,
    forecasts,
    indicators,
    lines,
    records,
    ticks,
    trades,
)
from marketflow.streaming import daily as daily_streams

JOBS = (
    quotes.watchlist_resume_points,
    landing.bar_range_scan,
    quotes.quote_backfill_publish,
    quotes.quote_intraday_poll,
    quotes.ticker_mark_upsert,
    quotes.ingest_all_timeframes,
    quotes.ingest_day_cycle,
    quotes.quotes_to_star,
    platform.quotes_to_features_run,
    staging.daily_consolidation,
    staging.staging_publish,
    staging.nightly_ordered_relay,
    staging.staging_to_flat_table,
    staging.staging_to_star_with_marks,
    staging.staging_database_copy,
    audits.tick_quarantine,
    audits.topic_staging_reconciliation,
    audits.ticker_coverage,
    ticks.staging_load_stream,
    ticks.star_load_stream,
    ticks.compact_star_load_stream,
    ticks.tick_flat_append_stream,
    ticks.tick_database_stream,
    ticks.tick_sink_evolving_stream,
    ticks.bar_revision_upsert_stream,
    indicators.late_tick_filter_stream,
    indicators.moving_averages_stream,
    daily_streams.daily_bars_stream,
    daily_streams.settled_daily_bars_stream,
    changes.change_apply_stream,
    extracts.database_snapshot,
    extracts.database_increment,
    replication.envelope_sink_stream,
    replication.connector_table_replication,
    edits.record_epoch_shift,
    edits.record_sentinel_replace,
    edits.feed_time_conversion,
    records.record_transform_chain_stream,
    records.date_sink_stream,
    lines.topic_audit_log_stream,
    lines.consume_as_group,
    lines.relay_line_files,
    lines.forward_topic,
    loads.warehouse_load,
    loads.warehouse_rejected_lines,
    loads.time_dimension_build,
    cascade.warehouse_cascade_rejects,
    quality.not_null_violations,
    quality.primary_key_violations,
    quality.foreign_key_violations,
    quality.range_check_violations,
    reports.stock_summary_view,
    trades.stock_summary_stream,
    reports.sector_quarter_summary,
    reports.trade_snowflake_join,
    reports.trade_indexed_lookup,
    reports.fact_partition_stats,
    reports.fact_partition_estimates,
    bars.latest_bars_preview,
    bars.target_date_bars,
    bars.history_today_split,
    bars.minute_to_daily_bars,
    bars.intraday_bar_rollup,
    daily.price_history_clean,
    daily.business_day_fill,
    daily.previous_business_day_close,
    daily.daily_close_interpolation,
    daily.seasonal_decomposition,
    closes.moving_averages_full_window,
    closes.close_differences,
    closes.stationarity_test,
    closes.stationarity_test_differenced,
    closes.differencing_order,
    closes.close_box_plot,
    closes.close_outliers,
    closes.close_quartiles_approx,
    closes.close_autocorrelation,
    closes.close_partial_autocorrelation,
    exports.moving_average_export,
    exports.export_star,
    exports.ticker_analysis_run,
    features.feature_scaling,
    features.sequence_windows,
    features.chronological_split_folds,
    baselines.linear_forecast_baseline,
    sequences.sequence_forecast,
    sequences.sequence_model_search,
    sequences.tuned_sequence_forecast,
    sequences.sequence_training_history,
    sequences.next_close_scoring,
    sequences.score_latest_bars,
    forecasts.forecast_monitor_stream,
    recurrent.recurrent_forecast,
    recurrent.recurrent_network_tuning,
    forests.forest_price_holdout,
    forests.forest_cross_validation,
    forests.forest_next_year_forecast,
    trials.trial_leaderboard,
    trials.best_trial_report,
    upkeep.list_tables,
    upkeep.show_table,
    upkeep.compact_table,
    upkeep.read_database_table,
    upkeep.tables_to_database,
)
