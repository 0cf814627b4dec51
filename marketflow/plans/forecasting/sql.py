"""DuckDB reference queries for the forecasting jobs expressible in SQL. Tests compare job output against them."""

from marketflow.plans.analysis.sql import CLOSES


def _scaled(column: str) -> str:
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"coalesce(({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0)"


def _trial_field_sql(path: str, sql_type: str) -> str:
    json_types = {
        "INT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
    }[sql_type]
    return f"CASE WHEN json_type(trial, '$.{path}') IN ({json_types}) THEN try_cast(trial ->> '$.{path}' AS {sql_type}) END"


_SCALED_CLOSES = f"""
    SELECT *, {_scaled("close_price")} AS close_scaled, {_scaled("ma30")} AS ma30_scaled,
        {_scaled("ma90")} AS ma90_scaled
    FROM ({CLOSES})"""

SCALED_FEATURES_SQL = f"SELECT ticker, bar_time, close_price, close_scaled, ma30_scaled, ma90_scaled FROM ({_SCALED_CLOSES})"

SLIDING_WINDOWS_SQL = f"""
    SELECT ticker, bar_time, list(close_scaled) OVER before AS closes, list(ma30_scaled) OVER before AS ma30s,
        list(ma90_scaled) OVER before AS ma90s, close_scaled AS label, row_no > n - ceil((n - 30) / 5) AS is_test
    FROM ({_SCALED_CLOSES})
    WINDOW before AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY row_no > 30"""

SPLITS_AND_FOLDS_SQL = f"""
    SELECT ticker, bar_time, row_no, CASE WHEN row_no > n - ceil(n / 5) THEN 'test' ELSE 'train' END AS split,
        (ntile(5) OVER (PARTITION BY ticker ORDER BY bar_time))::INT AS fold
    FROM ({CLOSES})"""

TRIAL_LEADERBOARD_SQL = rf"""
    WITH files AS (
        SELECT file_path, try_cast(content AS JSON) AS trial,
            regexp_extract(file_path, 'lstm_stock_model_([^/]+)/trial_(\d+)/trial\.json$', ['ticker', 'no']) AS path
        FROM trial_files),
    trials AS (
        SELECT file_path, path.ticker AS ticker, try_cast(path.no AS INT) AS trial_no,
            {_trial_field_sql("status", "VARCHAR")} AS status, {_trial_field_sql("score", "DOUBLE")} AS score,
            {_trial_field_sql("best_step", "INT")} AS best_step,
            {_trial_field_sql("hyperparameters.values.num_layers", "INT")} AS num_layers,
            {_trial_field_sql("hyperparameters.values.learning_rate", "DOUBLE")} AS learning_rate,
            {_trial_field_sql("hyperparameters.values.units_0", "INT")} AS units_0,
            {_trial_field_sql("hyperparameters.values.units_1", "INT")} AS units_1,
            {_trial_field_sql("hyperparameters.values.units_2", "INT")} AS units_2,
            {_trial_field_sql("metrics.metrics.loss.observations[0].value[0]", "DOUBLE")} AS train_loss,
            (status = 'COMPLETED' AND isfinite(score)) IS TRUE AS competes
        FROM files WHERE path.ticker != '' AND json_type(trial) = 'OBJECT')
    SELECT * EXCLUDE (competes), CASE WHEN competes THEN
        (row_number() OVER (PARTITION BY ticker, competes ORDER BY score, trial_no, file_path))::INT END AS place
    FROM trials"""

BEST_TRIALS_SQL = f"""
    SELECT ticker, count(*) OVER (PARTITION BY ticker) AS candidates, trial_no, score, num_layers,
        CASE WHEN num_layers IS NOT NULL THEN list_resize([units_0, units_1, units_2], num_layers) END AS layer_units,
        learning_rate
    FROM ({TRIAL_LEADERBOARD_SQL}) WHERE place IS NOT NULL QUALIFY place = 1"""
