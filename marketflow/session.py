"""Spark session setup, library configuration and the shared working directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS_CONF = "spark.marketflow.batchRows"
BLOCK_ROWS_CONF = "spark.marketflow.blockRows"
BROADCAST_BYTES_CONF = "spark.marketflow.broadcastBytes"
PARTITION_PERIOD_CONF = "spark.marketflow.partitionPeriod"

_COALESCE_CACHES_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Settings for unattended runs. They do not affect results.
RECOMMENDED_SETTINGS = {
    # Limit the blocks a task holds in memory while aggregating rows into them (the default is 128).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "marketflow") -> SparkSession:
    """Get or create the Spark session. The master and resources come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_batch_rows(spark: SparkSession) -> int:
    """Return the target row count per streaming commit. Larger backlogs are split into sequence ranges."""
    return int(spark.conf.get(BATCH_ROWS_CONF, "100000000"))


def get_partition_period(spark: SparkSession) -> str:
    """Return the partition granularity for new bar tables: `day`, `month` or `year`.

    Local mode defaults to `year` because single-machine datasets are too small for finer partitions.
    """
    return spark.conf.get(
        PARTITION_PERIOD_CONF, "year" if is_single_process(spark) else "day"
    )


def block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in one task. Keys with more rows are split."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, "50000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, as an in-memory size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024 * 1024)))


def get_parallelism(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the number of tasks to use when input size is a poor predictor of compute cost."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        tasks_per_core * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketflow-"))
    return sc.getCheckpointDir()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory, for runs without an output directory."""
    return f"{get_shared_dir(spark)}/marketflow/{job_name}-{uuid.uuid4().hex[:12]}"


def persist(
    rows: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> DataFrame:
    """Cache `rows`, allowing adaptive query execution to coalesce small partitions.

    By default Spark keeps every shuffle partition of a cached plan, so a small batch can produce hundreds of files.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_COALESCE_CACHES_CONF)
    conf.set(_COALESCE_CACHES_CONF, "true")
    try:
        return rows.persist(storage_level)
    finally:
        conf.set(_COALESCE_CACHES_CONF, previous_value)


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk to avoid recomputation without using cache memory, and unpersist on exit."""
    try:
        yield persist(rows, StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory to truncate lineage and survive executor loss.

    The `partition_by` column comes last in the result, and filters on it benefit from partition pruning.
    """
    path = new_work_dir(rows.sparkSession, "checkpoint")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
