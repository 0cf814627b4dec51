"""Output tables stored as plain directories of Parquet, CSV or text files, with atomic multi-table commits.

Spark's overwrite mode deletes before writing, cannot read the table being replaced, and covers only one table. A
commit therefore stages all new files, publishes a small JSON manifest with their destinations and the progress of
each stream or step, and only then renames them into the tables. A failure before the manifest is published leaves the
tables unchanged; after that point, any pending renames are completed the next time the store is opened.

Replaced tables and partitions are retained under `<root>/_history`. A store supports a single writer; a concurrent
writer fails at commit time.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from marketflow.operators.frames import bounds
from marketflow.operators.keys import find_new_rows, upsert_rows
from marketflow.session import get_partition_period, persist, new_work_dir
from marketflow.sources.folders import Folder

# CSV options that let strings, nulls and timestamps round-trip exactly.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_WRITE_OPTIONS = {"parquet": {}, "text": {}, "csv": _CSV_OPTIONS}

# An empty CSV field is always read as null. A custom null marker stops quoted empty strings from becoming null too.
_READ_OPTIONS = _WRITE_OPTIONS | {
    "csv": _CSV_OPTIONS | {"nullValue": "<unused null marker>"}
}

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Partitioning(NamedTuple):
    """Partition spec with one directory per value of a column.

    If `formula` (an integer SQL expression) is set, the partition column is derived on write and dropped on read.
    """

    column: str
    formula: str | None = None

    @classmethod
    def by_time(cls, spark: SparkSession, time_col: str) -> "Partitioning":
        """Partition by day, month or year, per the session config: `period=20240305`, `202403` or `2024`."""
        digits_dropped = {"day": 0, "month": 2, "year": 4}[get_partition_period(spark)]
        date_key_expr = (
            f"year({time_col}) * 10000L + month({time_col}) * 100 + day({time_col})"
        )
        return cls("period", f"({date_key_expr}) DIV {10**digits_dropped}")


class Store:
    """Transactional store for the tables under one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)
        self._state = {
            "version": 0,
            "tables": {},
            "counters": {},
            "draft": None,
            "modes": {},
        }
        self._commit_file = self._folder.last("_commits/*.json")
        if self._commit_file:
            self._state = json.loads(
                self._folder.read_text(f"_commits/{self._commit_file}")
            )
            self._move_files_in()

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "Store":
        """Open the store in `output_dir`, or create one in the shared work directory if none is given."""
        return cls(spark, output_dir or new_work_dir(spark, job_name))

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def tables(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._state["tables"])

    def counter(self, name: str, default: int | None = 0) -> int | None:
        """Return a committed counter, such as a stream's last batch ID or the last allocated ID."""
        return self._state["counters"].get(name, default)

    def has_files(self, table: str) -> bool:
        """Return whether a table has been written to, as opposed to being missing or only declared."""
        return table in self and self._folder.has(table)

    def read(self, table: str, if_absent: str | None = None) -> DataFrame:
        """Read a table with its stored schema. If missing, return an empty DataFrame with DDL schema `if_absent`."""
        if table in self:
            return self._load(table, [table])
        if if_absent is None:
            raise LookupError(f"There is no table {table} in {self.root}.")
        return self.spark.read.schema(if_absent).parquet()

    def read_near(self, table: str, df: DataFrame) -> DataFrame:
        """Read only the partitions that `df` would be written to, or the whole table if it is unpartitioned.

        Other partitions are pruned without being listed. Rows with a null partition value match no partition.
        """
        partitioning = self._state["tables"][table]["partitioning"]
        if partitioning is None:
            return self.read(table)
        column, formula = partitioning
        values = [
            row.part
            for row in df.selectExpr(f"{formula or column} AS part")
            .dropna()
            .distinct()
            .collect()
        ]
        return self._load(
            table,
            (f"{table}/{column}={value}" for value in values),
            col(column).isin(values),
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Collect changes to tables and counters, then write them concurrently and publish them atomically."""
        state = copy.deepcopy(self._state)
        version = self._state["version"] + 1
        staging_dir = f"_history/{version:012d}-{uuid.uuid4().hex[:12]}"
        commit = Commit(
            self,
            self._folder.path(f"{staging_dir}/new"),
            state["tables"],
            state["counters"],
        )
        try:
            yield commit
            commit.write()
        finally:
            commit.release()
        if state == self._state and not commit.modes:
            return
        state |= {"version": version, "draft": staging_dir, "modes": commit.modes}
        if self._folder.last("_commits/*.json") != self._commit_file:
            raise FileExistsError(f"Another writer has changed {self.root}.")
        self._folder.write_text(f"{staging_dir}/commit", json.dumps(state))
        self._folder.publish(f"{staging_dir}/commit", f"_commits/{version:012d}.json")
        if self._commit_file:
            self._folder.publish(
                f"_commits/{self._commit_file}", f"{self._state['draft']}/commit"
            )
        self._state, self._commit_file = state, f"{version:012d}.json"
        self._move_files_in()

    def create(
        self,
        partition_specs: Mapping[str, Partitioning] | None = None,
        /,
        **tables: DataFrame | str,
    ) -> None:
        """Create each missing table, either from an initial DataFrame or as an empty table from a DDL schema."""
        with self.commit() as commit:
            for table in (table for table in tables if table not in self):
                df_or_ddl, partitioning = tables[table], (partition_specs or {}).get(
                    table
                )
                if isinstance(df_or_ddl, str):
                    commit.declare(table, StructType.fromDDL(df_or_ddl), partitioning)
                else:
                    commit.replace(table, df_or_ddl, partitioning)

    def save(
        self,
        table: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        form: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        with self.commit() as commit:
            commit.replace(table, df, partitioning, form)
        return self.read(table)

    def _load(
        self, table: str, folders: Iterable[str], condition: Column | str = "true"
    ) -> DataFrame:
        metadata = self._state["tables"][table]
        schema, (column, formula) = StructType.fromJson(metadata["schema"]), metadata[
            "partitioning"
        ] or (None, None)
        reader = self.spark.read.schema(
            schema.add(column, "long") if formula else schema
        )
        paths = [
            self._folder.path(folder) for folder in folders if self._folder.has(folder)
        ]
        options = _READ_OPTIONS[metadata["format"]] | (
            {"basePath": self._folder.path(table)} if paths else {}
        )
        df = reader.load(paths, metadata["format"], **options).where(condition)
        return df.drop(column) if formula else df

    def _move_files_in(self) -> None:
        """Move the last commit's staged files into their tables. Idempotent: completed renames are skipped."""
        folder = self._folder
        staging_dir = self._state["draft"]
        for table, mode in self._state["modes"].items():
            staged_path = f"{staging_dir}/new/{table}"
            if mode == "append":
                folder.merge(staged_path, table)
                continue
            targets = (
                [table]
                if mode == "replace"
                else [f"{table}/{name}" for name in folder.names(staged_path)]
            )
            for target in (
                target
                for target in targets
                if folder.has(f"{staging_dir}/new/{target}")
            ):
                if folder.has(target):
                    folder.publish(target, f"{staging_dir}/replaced/{target}")
                folder.publish(f"{staging_dir}/new/{target}", target)


class Commit:
    """Pending changes to a store, at most one per table. They are not visible to `store.read` until committed."""

    def __init__(
        self, store: Store, draft: str, tables: dict, counters: dict[str, int]
    ):
        self.store = store
        self.counters = counters
        self.modes: dict[str, str] = {}
        self._draft = draft
        self._tables = tables
        self._rows: dict[str, DataFrame] = {}
        self._cached: list[DataFrame] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame shared by several writes until the commit ends. Lost partitions are recomputed."""
        if not df.is_cached:
            self._cached.append(persist(df))
        return df

    def absent(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return rows whose key is not in the table. Keys must determine partitions. Initial loads skip the lookup."""
        if not self.store.has_files(table):
            return df
        return find_new_rows(self.cache(df), self.store.read_near(table, df), key_cols)

    def reserve_ids(self, counter: str, df: DataFrame, order_col: str) -> str:
        """Reserve unused IDs that increase with the unique integer `order_col` and return their SQL expression.

        Each ID is `order_col` plus a constant. IDs may have gaps, but need no sort and are deterministic on retry.
        """
        min_value, max_value = bounds(df, order_col)
        if min_value is None:
            return order_col
        id_offset = max(self.counters.get(counter, min_value - 1) + 1 - min_value, 0)
        self.counters[counter] = max_value + id_offset
        return f"{order_col} + {id_offset}L"

    def declare(
        self,
        table: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        form: str = "parquet",
    ) -> None:
        """Register a table's schema and layout. Fails if its directory exists but is not managed by the store."""
        if table not in self._tables and Folder(self.store.spark, self.store.root).has(
            table
        ):
            raise FileExistsError(
                f"{self.store.root}/{table} exists, but is no table of this output folder."
            )
        layout = {"partitioning": partitioning and list(partitioning), "format": form}
        self._tables[table] = {"schema": schema.jsonValue(), **layout}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        form: str = "parquet",
    ) -> None:
        """Overwrite the whole table with `df`."""
        self.declare(table, df.schema, partitioning, form)
        self._plan(table, df, "replace")

    def replace_partitions(
        self, table: str, df: DataFrame, sort_by: str | None = None
    ) -> None:
        """Overwrite the partitions present in `df` and leave the rest untouched (dynamic partition overwrite)."""
        self._plan(
            table,
            df,
            "replace_partitions" if self._tables[table]["partitioning"] else "replace",
            sort_by,
        )

    def upsert(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert full rows by rewriting the affected partitions. Keys must be unique and determine the partition."""
        if self.store.has_files(table):
            df = upsert_rows(self.store.read_near(table, self.cache(df)), df, key_cols)
        self.replace_partitions(table, df, sort_by=key_cols[0])

    def append(
        self,
        table: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        form: str = "parquet",
        sort_by: str | None = None,
    ) -> None:
        """Append rows, creating the table or evolving its schema with new nullable columns as needed."""
        if table not in self._tables:
            self.declare(table, df.schema, partitioning, form)
        schema = StructType.fromJson(self._tables[table]["schema"])
        new_fields = [
            StructField(field.name, field.dataType, True, field.metadata)
            for field in df.schema
        ]
        new_fields = [field for field in new_fields if field.name not in schema.names]
        self._tables[table]["schema"] = StructType(
            schema.fields + new_fields
        ).jsonValue()
        self._plan(table, df, "append", sort_by)

    def write(self) -> None:
        """Run the pending writes as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=max(len(self._rows), 1)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.store.spark)(self._write), name
                )
                for name in self._rows
            ]
        for future in futures:
            future.result()

    def release(self) -> None:
        """Unpersist the DataFrames persisted by `cache`."""
        for df in reversed(self._cached):
            df.unpersist()

    def _plan(
        self, table: str, df: DataFrame, mode: str, sort_by: str | None = None
    ) -> None:
        if table in self.modes:
            raise ValueError(f"A commit can change {table} only once.")
        column, formula = self._tables[table]["partitioning"] or (None, None)
        if formula:
            # Rebalance to avoid small files: otherwise every task would write a file to every partition.
            df = df.withColumn(column, expr(f"BIGINT({formula})")).hint(
                "rebalance", column
            )
        if sort_by:
            df = df.sortWithinPartitions(*filter(None, (column, sort_by)))
        self.modes[table], self._rows[table] = mode, df

    def _write(self, table: str) -> None:
        file_format = self._tables[table]["format"]
        partitioning = self._tables[table]["partitioning"]
        writer = self._rows[table].write.options(
            **_WRITE_OPTIONS[file_format], **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.save(
            f"{self._draft}/{table}",
            file_format,
            partitionBy=partitioning and partitioning[0],
        )
