"""Run pipeline stages with checkpoints so an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from stakemap.sources.store import VersionedStore

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_resumably(
    spark: SparkSession,
    stages: Iterable[Stage],
    data_dir: str,
    tables: Sequence[str],
    folder: str,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, checkpointed as table ``rows`` in ``<folder>/<name>``.

    ``tables`` lists every table the stages read from ``data_dir``; the first is the input to the
    first stage. A stage is skipped if it has already completed with the same input files and
    upstream output. Changes to stage code are not detected and require a new folder.
    """
    paths = [f"{data_dir}/{table}.parquet" for table in tables]
    df = spark.read.parquet(paths[0])
    input_fingerprint = _fingerprint_files(spark, paths)
    tag = input_fingerprint
    for name, stage in stages:
        store = VersionedStore(spark, f"{folder}/{name}")
        checkpoint = next(store.versions(tag), None)
        version = checkpoint or store.publish({"rows": stage(spark, df, data_dir)}, tag)
        df = version.read("rows")
        tag = f"{input_fingerprint}-after-{name}-{version.number}"
        yield name, df


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash file paths, sizes and modification times without reading file contents."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
