"""Test helpers for writing input tables, comparing results with reference SQL, and injecting commit failures."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.schemas import INPUT_SCHEMAS
from marketflow.sources.folders import Folder

FIRST_TIME = datetime(2024, 3, 1)
BAR_SPACING = timedelta(hours=5)


def job_name(value) -> str:
    """Return the pytest ID for a parameter: the function name for a job, or an empty string for its SQL."""
    return getattr(value, "__name__", "")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in _sort_table(table).to_pylist()]


def list_data_files(output_dir: str, subdir: str) -> set[Path]:
    """List the part files under a directory recursively, asserting that there is at least one."""
    files = set(Path(output_dir, subdir).rglob("part-*"))
    assert files
    return files


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the input records Spark tasks report while `action` runs. Each cached batch counts as one record."""
    context = spark.sparkContext._jsc.sc()

    def get_counts_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stages = (stage_list.apply(i) for i in range(stage_list.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    baseline = get_counts_by_stage()
    action()
    return sum(
        count
        for stage_id, count in get_counts_by_stage().items()
        if stage_id not in baseline
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> pa.Table:
    """Assert that the query's columns match `df` in value and type, ignoring row order. Return all of `df` as Arrow."""
    full_table = df.toArrow()
    expected = _sort_table(run_sql(sql, data_dir))
    actual = _sort_table(full_table.select(expected.column_names))
    assert actual.num_rows == expected.num_rows > 0
    for name in expected.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(expected_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(False),
                expected_col.to_numpy(False),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
    return full_table


def assert_ids_match_keys(star_table: pa.Table) -> None:
    """Assert that surrogate keys map one-to-one to natural keys in a joined star schema."""
    pdf = star_table.to_pandas()
    for surrogate, natural in (("stock_id", "ticker"), ("date_id", "bar_time")):
        assert (
            len(pdf[[surrogate, natural]].drop_duplicates())
            == pdf[surrogate].nunique()
            == pdf[natural].nunique()
        )
    assert "price_id" not in pdf or pdf["price_id"].is_unique


def write_table(
    data_dir: str, table_name: str, rows: Iterable[dict] | pa.Table
) -> None:
    """Atomically append a Parquet file to an input table. Columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
        )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def deliver_in_batches(
    source_dir: str,
    data_dir: str,
    table_name: str,
    num_batches: int = 2,
    order: str = "ascending",
) -> Iterator[int]:
    """Copy the input tables, writing `table_name` in batches split on its first column and yielding after each."""
    for other_name in INPUT_SCHEMAS.keys() - {table_name}:
        write_table(
            data_dir, other_name, pq.read_table(f"{source_dir}/{other_name}.parquet")
        )
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    table = table.sort_by([(table.column_names[0], order)])
    for batch_id, indices in enumerate(
        np.array_split(np.arange(table.num_rows), num_batches)
    ):
        write_table(
            data_dir,
            table_name,
            table.take(np.random.default_rng(batch_id).permutation(indices)),
        )
        yield batch_id


def write_messages(
    data_dir: str,
    table_name: str,
    messages: Iterable[str | None],
    first_offset: int = 0,
) -> None:
    indexed = enumerate(messages, first_offset)
    write_table(
        data_dir,
        table_name,
        [
            dict(msg_offset=i, received_at=FIRST_TIME, message=text)
            for i, text in indexed
        ],
    )


def make_tick_message(**overrides) -> str:
    """Build a JSON tick message from defaults and overrides. Pass `...` to omit a key."""
    defaults = dict(
        Ticker="AAA",
        Datetime="2024-03-01 10:00:00",
        Timeframe="1m",
        Open=2,
        High=3.5,
        Low=1.5,
        Close=2.5,
    )
    return json.dumps(
        {
            key: value
            for key, value in (defaults | {"Volume": 7} | overrides).items()
            if value is not ...
        }
    )


def write_closes(data_dir: str, closes: dict[str, np.ndarray]) -> None:
    """Stage each ticker's closes in random order, plus duplicate bars and rows with nulls that jobs must ignore."""
    bars = [
        dict(
            ticker=ticker,
            bar_time=FIRST_TIME + step * BAR_SPACING,
            close_price=float(close),
            timeframe="1h",
        )
        for ticker, values in closes.items()
        for step, close in enumerate(values)
    ]
    np.random.default_rng(1).shuffle(bars)
    null_bars = [
        bar | {column: None}
        for column in ("ticker", "bar_time", "close_price")
        for bar in bars[::9]
    ]
    duplicates = [bar | {"close_price": -1.0} for bar in bars[::5]]
    write_table(
        data_dir,
        "stock_data",
        [bar | {"bar_id": i} for i, bar in enumerate(null_bars + bars + duplicates)],
    )


def random_walk(length: int, seed: int, start: float = 100.0) -> np.ndarray:
    return start + np.cumsum(np.random.default_rng(seed).normal(size=length))


@contextmanager
def stopping_at_commit(after: bool = False, skip: int = 0) -> Iterator[None]:
    """Allow `skip` commits, then inject a failure just before or after the next one and assert that the job raises."""
    original_publish, commits = Folder.publish, []

    def publish_or_fail(folder: Folder, temp_name: str, name: str) -> None:
        commits.extend([name] if name.endswith(".json") else [])
        if after or len(commits) <= skip:
            original_publish(folder, temp_name, name)
        if len(commits) > skip:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
