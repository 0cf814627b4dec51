"""Parallel reads and writes of SQL databases over JDBC."""

import logging
import re
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from marketflow.operators.frames import bounds, with_columns
from marketflow.session import is_single_process, new_work_dir

URL_CONF = "spark.marketflow.jdbc.url"
USER_CONF = "spark.marketflow.jdbc.user"
PASSWORD_CONF = "spark.marketflow.jdbc.password"

# Disable embedded Derby's log file and let its writers wait indefinitely for locks.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.locks.waitTimeout": "-1",
}

_WRITE_ATTEMPTS = 3
_ROWS_PER_REQUEST = "10000"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC database with its URL, credentials and maximum number of concurrent connections."""

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Return the database at `url` or the configured URL, with credentials from the session config.

        In local mode with neither URL set, use a new embedded Derby database that is private to this process.
        """
        url = url or spark.conf.get(URL_CONF, None)
        if url:
            return cls(
                spark,
                url,
                spark.conf.get(USER_CONF, None),
                spark.conf.get(PASSWORD_CONF, None),
            )
        if not is_single_process(spark):
            raise ValueError(
                f"Set {URL_CONF} to a database that all executors can reach."
            )
        for name, value in _EMBEDDED_SETTINGS.items():
            spark._jvm.System.setProperty(name, value)
        # Derby interprets a database name that starts with two slashes as a server address.
        database_dir = re.sub("^file:/+", "/", new_work_dir(spark, "database"))
        return cls(spark, f"jdbc:derby:{database_dir};create=true")

    def create_table(self, table: str, like: DataFrame, key: str) -> None:
        """Create a table with the schema of `like` and an integer primary key, if it does not exist."""
        # A primary key must be NOT NULL, which Spark only declares for non-nullable expressions.
        self._writer(
            with_columns(like.limit(0), **{key: f"coalesce({key}, 0)"}), table
        ).mode("ignore").save()
        connect = self.spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, self.user, self.password)) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            with closing(
                metadata.getPrimaryKeys(connection.getCatalog(), None, stored_name)
            ) as primary_keys:
                has_primary_key = primary_keys.next()
            if not has_primary_key:
                with closing(connection.createStatement()) as statement:
                    statement.executeUpdate(
                        f"ALTER TABLE {table} ADD PRIMARY KEY ({self._quoted(key)})"
                    )

    def insert_absent(self, table: str, rows: DataFrame, key: str) -> None:
        """Insert rows whose integer key is not in the table. Each task writes one key range in one transaction.

        If a task is lost just after committing, its retry violates the primary key. The write is then retried
        with only the rows that are still missing.
        """
        min_key, max_key = bounds(rows, key)
        if min_key is None:
            return
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            existing_keys = (
                self._scan(table, key, min_key, max_key)
                .where(f"{key} >= {min_key}L AND {key} <= {max_key}L")
                .select(key)
            )
            new_rows = rows.join(existing_keys, key, "left_anti").repartitionByRange(
                self.connections, key
            )
            try:
                self._writer(new_rows.sortWithinPartitions(key), table).mode(
                    "append"
                ).save()
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Attempt %d to write %s failed; going on with the rows still absent.",
                    attempt,
                    table,
                )

    def read(self, table: str, key: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned by its integer key."""
        quoted_key = self._quoted(key)
        bounds_query = f"(SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {table}) AS ends"
        min_key, max_key = self.spark.read.load(
            format="jdbc", dbtable=bounds_query, **self._options()
        ).first()
        return self._scan(table, key, min_key or 0, max_key or 0)

    def _scan(
        self, table: str, key: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            **self._options(), dbtable=table, fetchsize=_ROWS_PER_REQUEST
        )
        return reader.load(
            partitionColumn=key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _writer(self, rows: DataFrame, table: str) -> DataFrameWriter:
        return rows.write.format("jdbc").options(
            **self._options(), dbtable=table, batchsize=_ROWS_PER_REQUEST
        )

    def _options(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "preferTimestampNTZ": "true",
        }
        return {name: value for name, value in options.items() if value is not None}

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)
