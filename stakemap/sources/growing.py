"""Incremental tables in a versioned store, whose write cost scales with batch size, not table size.

Each batch writes only its own rows, as a new segment per affected partition, plus a manifest of all
live segments. Once a partition has ``fan_in`` small segments at one level, they are compacted into
one segment at the next level. This keeps write and read amplification logarithmic.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from stakemap.sources.folders import Folder
from stakemap.sources.store import (
    MissingTableError,
    VersionedStore,
    Version,
    run_concurrently,
)

COMPACTION_FAN_IN = 16

_PARTITION_COLUMN = "part_key"
_LARGE_SEGMENT_BYTES = 2**30
_FINAL_LEVEL = -1


@dataclass(frozen=True, eq=False)
class IncrementalTable:
    """An append-only table, or a merge-on-read table that ``fold`` reduces to one row per key.

    ``partition`` is a numeric or date expression derived from the key. The table is read as of a
    version, which defaults to the latest committed version that wrote to it.
    """

    store: VersionedStore
    name: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    partition: Column | None = None
    fan_in: int = COMPACTION_FAN_IN

    def is_in(self, version: Version) -> bool:
        """Return whether the version contains a manifest for this table."""
        return version.has(f"{self.name}.json")

    def pieces(
        self, as_of: Version | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Read the stored rows of all or selected partitions, without applying ``fold``."""
        as_of = as_of or self._newest()
        if as_of is None:
            raise MissingTableError(
                f"No run has completed {self.name} in {self.store.path}"
            )
        schema, segments = self._manifest(as_of)
        selected_parts = (
            segments if parts is None or self.partition is None else map(str, parts)
        )
        return self._scan(
            schema,
            [path for part in selected_parts for path, _ in segments.get(part, [])],
        )

    def read(
        self, as_of: Version | None = None, parts: Iterable | None = None
    ) -> DataFrame:
        """Read all or selected partitions, applying ``fold`` if it is set."""
        return self._folded(self.pieces(as_of, parts))

    def add(self, draft: Version, df: DataFrame) -> list[str]:
        """Append rows in a draft version and return the affected partitions."""
        return self.add_to(self._newest(), draft, df)

    def add_to(self, base: Version | None, draft: Version, df: DataFrame) -> list[str]:
        """Like ``add``, but append to the table as of ``base``, or to an empty table if it is None."""
        segments = self._manifest(base)[1] if base else {}
        df = self._folded(df)
        new_segments = self._write(df, f"{draft.name}/{self.name}")
        for part, path in new_segments.items():
            segments.setdefault(part, []).append((path, 0))

        compactions = {
            part: plan
            for part in new_segments
            if (plan := self._take_due(segments[part]))[0]
        }
        if compactions:
            to_compact = self._scan(
                df.schema, [path for paths, _ in compactions.values() for path in paths]
            )
            compacted = (
                self._folded(to_compact) if self.fold else to_compact.hint("rebalance")
            )
            for part, path in self._write(
                compacted, f"{draft.name}/{self.name}_merged"
            ).items():
                segments[part].append((path, compactions[part][1]))
        manifest = json.dumps({"schema": df.schema.jsonValue(), "pieces": segments})
        Folder(draft.spark, draft.path).touch(f"{self.name}.json", manifest.encode())
        return list(new_segments)

    def _newest(self) -> Version | None:
        return next(filter(self.is_in, self.store.versions()), None)

    def _manifest(self, version: Version) -> tuple[StructType, dict[str, list]]:
        manifest = json.loads(
            Folder(version.spark, version.path).read(f"{self.name}.json")
        )
        return StructType.fromJson(manifest["schema"]), manifest["pieces"]

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.fold(df) if self.fold else df

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        reader = self.store.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self.store.path}/{path}" for path in paths])

    def _write(self, df: DataFrame, path: str) -> dict[str, str]:
        """Write the rows and return each partition's segment path, relative to the store."""
        target = f"{self.store.path}/{path}"
        if self.partition is None:
            df.write.parquet(target)
            return {"": path}
        partitioned = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned.write.parquet(target, partitionBy=_PARTITION_COLUMN)
        partition_dirs = Folder(self.store.spark, target).last_to_first(
            f"{_PARTITION_COLUMN}=*"
        )
        return {name.partition("=")[2]: f"{path}/{name}" for name in partition_dirs}

    def _take_due(self, segments: list) -> tuple[list[str], int]:
        """Pop the newest segments if due for compaction, and return their paths and target level."""
        candidates, level = [], 0
        while True:
            same_level = list(
                takewhile(lambda segment: segment[1] == level, reversed(segments))
            )
            if len(same_level) + bool(candidates) < self.fan_in:
                break
            candidates += [segments.pop()[0] for _ in same_level]
            level += 1
        folder = Folder(self.store.spark, self.store.path)
        large_paths = [
            path for path in candidates if folder.size(path) >= _LARGE_SEGMENT_BYTES
        ]
        segments[:0] = [(path, _FINAL_LEVEL) for path in large_paths]
        return [path for path in candidates if path not in large_paths], level


def append_and_commit(
    draft: Version, batches: Mapping[IncrementalTable, DataFrame]
) -> Version:
    """Append to several tables concurrently and commit them as one version."""
    run_concurrently(
        draft.spark, [partial(table.add, draft, df) for table, df in batches.items()]
    )
    return draft.commit()


def append(
    store: VersionedStore, tables: Mapping[str, DataFrame], tag: str = ""
) -> Version:
    """Append rows to the named tables and commit a new version."""
    batches = {IncrementalTable(store, name): df for name, df in tables.items()}
    return append_and_commit(store.draft(tag), batches)


def read_appended(store: VersionedStore, name: str) -> DataFrame:
    """Read all rows appended to a table by committed versions."""
    return IncrementalTable(store, name).read()
