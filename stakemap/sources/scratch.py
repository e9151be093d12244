"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stakemap.sources.folders import ScratchFolder

_ROW_GROUP_BYTES = 128 * 2**20
# On-disk size. Rows are about three times larger in a shuffle than in Parquet.
_REPARTITION_BYTES_PER_TASK = 16 * 2**20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stakemap-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint directory, to be deleted on application exit."""
    return ScratchFolder(spark, get_checkpoint_dir(spark)).path


def materialize(table: DataFrame) -> DataFrame:
    """Compute the table once, write it to scratch storage and read it back.

    This truncates the lineage and gives the optimizer the table's actual size, so a later join
    broadcasts it only if it is small.
    """
    return _write_and_scan(
        table, create_scratch_folder(table.sparkSession), table.sparkSession
    )


class IterationMaterializer:
    """Materializes the result of each iteration, keeping only the latest on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._newest: ScratchFolder | None = None

    def advance(self, table: DataFrame) -> DataFrame:
        """Materialize the next result and delete the previous one, which becomes unreadable."""
        folder = ScratchFolder(self._spark, get_checkpoint_dir(self._spark))
        materialized = _write_and_scan(table, folder.path, self._spark)
        self.close()
        self._newest = folder
        return materialized

    def close(self) -> None:
        """Delete the latest materialized result."""
        if self._newest:
            self._newest.remove()
        self._newest = None


def _write_and_scan(table: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    table.write.parquet(f"{folder}/rows")
    return spark.read.schema(table.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist the table for reuse across several outputs, and unpersist it on exit."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query in the session.

    Otherwise, shuffle files from iterative jobs accumulate until JVM garbage collection runs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without executing the query."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan before expensive per-row work if it would otherwise leave cores idle.

    Tasks read whole row groups, so a few modestly sized files use only a few cores. Larger inputs
    are returned without a shuffle. The partition count grows with input size to bound task size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    needs_repartition = (
        size_bytes < cores * _ROW_GROUP_BYTES and len(df.inputFiles()) < cores
    )
    tasks_per_core = 1 + size_bytes // (cores * _REPARTITION_BYTES_PER_TASK)
    return df.repartition(cores * tasks_per_core) if needs_repartition else df
