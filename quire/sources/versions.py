"""Versioned Parquet tables whose previous version stays readable during an update."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quire.sources.files import Location
from quire.sources.outputs import write_table

_MARKER_PREFIX = "_version-"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that rotates its versions through a fixed number of slot folders.

    A version is committed by its marker file, which is written last. A partial write is therefore
    invisible to readers, and the next write reuses its slot.
    """

    spark: SparkSession
    folder: str
    slots: int = 3

    def _slot(self, index: int) -> Location:
        return Location(self.spark, self.folder) / f"slot-{index % self.slots}"

    def _newest(self) -> tuple[int, int]:
        """Return the latest committed version and its slot index, or (-1, -1) if there is none."""
        committed_versions = [
            (int(name.removeprefix(_MARKER_PREFIX)), index)
            for index in range(self.slots)
            for name in self._slot(index).matching(f"{_MARKER_PREFIX}*")
        ]
        return max(committed_versions, default=(-1, -1))

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self._newest()[0]

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read the latest committed version, falling back to ``default`` before the first write."""
        if default is not None and self.version() < 0:
            return default
        return self.spark.read.parquet(self.location().path)

    def location(self) -> Location:
        """Return the folder of the latest committed version."""
        version, index = self._newest()
        if version < 0:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return self._slot(index)

    def size(self) -> int:
        """Return the size of the latest committed version in bytes."""
        return self.location().size()

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        writer: Callable[[DataFrame, str], None] = write_table,
    ) -> None:
        """Write ``df`` as the next version. It may be derived from the current version."""
        latest_version, index = self._newest()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(f"{self.folder} is already at version {latest_version}")
        slot = self._slot(index + 1)
        writer(df, slot.path)
        (slot / f"{_MARKER_PREFIX}{version}").touch()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where an upsert's cost scales with its own size.

    Upserts are stored as versioned deltas alongside the base table, and ``combine`` merges them by
    key on read. Deltas are compacted into the base once their total size reaches that of the base,
    so all rewrites together cost at most twice the size of the deltas. Single writer only.
    """

    spark: SparkSession
    folder: str
    combine: Callable[[DataFrame], DataFrame]

    @property
    def _base(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/base")

    def _change(self, index: int) -> Location:
        return Location(self.spark, self.folder) / f"changes/{index}"

    def _state(self) -> tuple[int, list[Location]]:
        """Return the latest committed version and the deltas not yet compacted into the base."""
        version, deltas = self._base.version(), []
        while (self._change(len(deltas)) / f"{_MARKER_PREFIX}{version + 1}").exists():
            deltas.append(self._change(len(deltas)))
            version += 1
        return version, deltas

    def version(self) -> int:
        """Return the version of the last applied upsert, or -1 if there is none."""
        return self._state()[0]

    def read(self) -> DataFrame:
        """Return one row per key, with all deltas applied."""
        delta_paths = [delta.path for delta in self._state()[1]]
        base_df = self._base.read()
        if not delta_paths:
            return base_df
        return self.combine(
            base_df.unionByName(
                self.spark.read.schema(base_df.schema).parquet(*delta_paths)
            )
        )

    def apply(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df`` as the next version. It must have one row per key."""
        latest_version, deltas = self._state()
        if version != latest_version + 1:
            raise ValueError(
                f"{self.folder} is at version {latest_version} and cannot take {version}"
            )
        if latest_version < 0:
            self._base.write(updates_df, version)
            return
        new_delta = self._change(len(deltas))
        write_table(updates_df, new_delta.path)
        (new_delta / f"{_MARKER_PREFIX}{version}").touch()
        if sum(delta.size() for delta in [*deltas, new_delta]) >= self._base.size():
            self.compact()

    def compact(self) -> None:
        """Merge all deltas into the base, so that it holds the full table."""
        version, deltas = self._state()
        if deltas:
            self._base.write(self.read(), version)
