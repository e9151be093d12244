"""Versioned storage for job outputs.

Overwriting a table in place loses data if the job fails and exposes readers to a mix of two runs.
Instead, each run writes a new directory and adds a commit marker as its last step. Readers ignore
uncommitted directories, and tables are never modified or deleted::

    serving/v00000001/{enriched,sector_summary,country_summary,_COMPLETE}
    serving/v00000002/enriched        (an interrupted or in-progress run)

Streaming jobs add one version per micro-batch. The ``_RECENT`` file indexes the latest versions to
avoid a full directory listing. A store supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakemap.sources.folders import Folder

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"
_RECENT = "_RECENT"
_RECENT_VERSIONS = 64
_VERSION_GLOB = "v" + "[0-9]" * 8


class MissingTableError(FileNotFoundError):
    """Raised when the requested table has no committed version."""


def run_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], object]]
) -> list:
    """Run independent writes as concurrent Spark jobs so that small jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


class Version:
    """The set of tables written by a single run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schemas: dict[str, StructType] = {}

    @property
    def name(self) -> str:
        """The directory name, made up of the version number and an optional tag."""
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        """The 1-based version number. Uncommitted runs also consume a number."""
        return int(self.name[1:].partition("-")[0])

    @property
    def tag(self) -> str:
        """The version's tag, such as the ID of the micro-batch that produced it."""
        return self.name.partition("-")[2]

    def has(self, name: str) -> bool:
        """Return whether this version contains the named table."""
        return Folder(self.spark, self.path).has(name)

    def read(self, name: str) -> DataFrame:
        """Read a table from this version."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(f"{self.path}/{name}")

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each table as Parquet to a subdirectory named after it."""
        self._schemas.update({name: df.schema for name, df in tables.items()})
        run_concurrently(
            self.spark,
            [
                partial(df.write.parquet, f"{self.path}/{name}")
                for name, df in tables.items()
            ],
        )

    def commit(self) -> "Version":
        """Atomically make all tables in this version visible to readers."""
        Folder(self.spark, self.path).touch(_COMMIT_MARKER)
        _log.info("Published %s", self.path)
        return self


def read_versions(versions: Sequence[Version], name: str) -> DataFrame:
    """Read the named table from multiple versions in a single scan."""
    reader = versions[0].spark.read.schema(versions[0].read(name).schema)
    return reader.parquet(*[f"{version.path}/{name}" for version in versions])


class VersionedStore:
    """A directory of sequentially numbered output versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self._last_draft: Version | None = None

    def version(self, name: str) -> Version:
        """Return the version with the given name."""
        if self._last_draft and self._last_draft.name == name:
            return self._last_draft
        return Version(self.spark, f"{self.path}/{name}")

    def _recent_names(self) -> list[str]:
        """Return recent version names, newest first, including uncommitted drafts.

        Falls back to a directory listing if the ``_RECENT`` index is missing or corrupt.
        """
        if self._folder.has(_RECENT):
            with suppress(ValueError, Py4JJavaError):
                return json.loads(self._folder.read(_RECENT))
        return list(
            islice(self._folder.last_to_first(f"{_VERSION_GLOB}*"), _RECENT_VERSIONS)
        )

    def _names(self) -> Iterator[str]:
        recent_names = self._recent_names()
        yield from recent_names
        if len(recent_names) == _RECENT_VERSIONS:
            all_names = self._folder.last_to_first(f"{_VERSION_GLOB}*")
            yield from (name for name in all_names if name < recent_names[-1])

    def _complete(self, names: Iterable[str], tag: str) -> Iterator[Version]:
        for version in map(self.version, names):
            if tag in ("", version.tag) and self._folder.has(
                f"{version.name}/{_COMMIT_MARKER}"
            ):
                yield version

    def versions(self, tag: str = "") -> Iterator[Version]:
        """Iterate over committed versions, newest first, optionally filtered by tag."""
        return self._complete(self._names(), tag)

    def is_empty(self) -> bool:
        """Return whether the store has no committed versions."""
        return not any(self.versions())

    def has_tag(self, tag: str) -> bool:
        """Return whether a recent committed version has this tag. Used to skip replayed batches."""
        return any(self._complete(self._recent_names(), tag))

    def latest(self, tag: str = "") -> Version:
        """Return the latest committed version, optionally filtered by tag."""
        version = next(self.versions(tag), None)
        if version is None:
            raise MissingTableError(f"No run has completed in {self.path}")
        return version

    def since(self, name: str) -> list[Version]:
        """Return the latest version containing the named table, followed by all later versions."""
        versions = []
        for version in self.versions():
            versions.append(version)
            if version.has(name):
                return versions[::-1]
        raise MissingTableError(f"No run has completed {name} in {self.path}")

    def read(self, name: str) -> DataFrame:
        """Read a full-refresh table from the latest committed version."""
        return self.latest().read(name)

    def draft(self, tag: str = "") -> Version:
        """Allocate the next version, which is not visible to readers until committed."""
        recent_names = self._recent_names()
        number = self.version(recent_names[0]).number + 1 if recent_names else 1
        name = f"v{number:08d}-{tag}" if tag else f"v{number:08d}"
        names = [name, *recent_names][:_RECENT_VERSIONS]
        self._folder.touch(_RECENT, json.dumps(names).encode(), replace=True)
        # The draft caches the schemas it writes, so the next batch can skip schema inference.
        self._last_draft = Version(self.spark, f"{self.path}/{name}")
        return self._last_draft

    def publish(self, tables: Mapping[str, DataFrame], tag: str = "") -> Version:
        """Write the tables as the next version and commit it."""
        version = self.draft(tag)
        version.write(tables)
        return version.commit()
