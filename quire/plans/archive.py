"""Extract history: one dated extract per collection and ``snapshot_date``."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.logic import any_of
from quire.operators.columns import union_by_name
from quire.operators.joins import lookup, semi_join
from quire.sources.files import Location
from quire.sources.manifests import ConcurrentCommitError, ManifestLog
from quire.sources.markers import rows_digest
from quire.sources.scratch import stage

# Maximum number of collections whose latest dates are pushed down to the scan as a filter.
MAX_FILTERED_COLLECTIONS = 64

# Extracts with an average file size below this threshold are worth compacting.
SMALL_FILE_BYTES = 4 << 20

_DATED = "dated"
_LATEST = "latest"
_TOTALS = "totals"
_SNAPSHOT_KEY = ["collection", "snapshot_date"]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EXPECTED_TOTALS_SCHEMA = "copy string, collection string, day string, totals struct<size: long, digest: string>"


def get_latest_dates(extracts_df: DataFrame) -> DataFrame:
    """Return the latest ``snapshot_date`` for each collection."""
    return extracts_df.groupBy("collection").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def get_latest_extract(extracts_df: DataFrame) -> DataFrame:
    """Return the rows of each collection's latest snapshot.

    The dates are collected first and applied as a literal filter, which lets the scan skip the
    files and row groups of all other months and avoids shuffling the rows.
    """
    latest_dates_df = get_latest_dates(extracts_df)
    latest_dates = latest_dates_df.limit(MAX_FILTERED_COLLECTIONS + 1).collect()
    if len(latest_dates) > MAX_FILTERED_COLLECTIONS:
        return semi_join(extracts_df, latest_dates_df, ["collection", "snapshot_date"])
    collection = F.col("collection")
    snapshot_date = F.col("snapshot_date")
    return extracts_df.filter(
        any_of(
            (snapshot_date == day)
            & collection.isin([name for name, latest in latest_dates if latest == day])
            for day in sorted({day for _, day in latest_dates})
        )
    )


def build_snapshot_calendar(extracts_df: DataFrame) -> DataFrame:
    """Return each collection's dates, numbered as ``month``, with the previous and next date.

    The result is staged so that the planner knows how small it is before shuffling for a join.
    """
    window = Window.partitionBy("collection").orderBy("snapshot_date")
    return stage(
        extracts_df.select("collection", "snapshot_date")
        .distinct()
        .withColumns(
            {
                "month": F.row_number().over(window),
                "previous_date": F.lag("snapshot_date").over(window),
                "next_date": F.lead("snapshot_date").over(window),
            }
        )
    )


class _ArchiveEntry(NamedTuple):
    """A stored extract, identified by the three directory names in its path."""

    write: str
    day: str
    collection: str

    @property
    def path(self) -> str:
        return "/".join(self)

    @property
    def key(self) -> tuple[str | None, ...]:
        """The decoded collection and date partition values, as strings."""
        values = (
            unquote(name.partition("=")[2]) for name in (self.collection, self.day)
        )
        return tuple(None if value == _NULL_PARTITION else value for value in values)


def _entries(manifest: dict, kind: str) -> set[_ArchiveEntry]:
    return {_ArchiveEntry(*path.split("/")) for path in manifest.get(kind, ())}


def _newest(entries: Iterable[_ArchiveEntry]) -> set[_ArchiveEntry]:
    sorted_entries = sorted(
        (entry for entry in entries if entry.day[-1].isdigit()), key=lambda e: e.day
    )
    return set({entry.collection: entry for entry in sorted_entries}.values())


def _compute_control_totals(stored_df: DataFrame) -> DataFrame:
    """Compute the row count (``size``) and content ``digest`` per ``collection`` and ``day``."""
    digest = rows_digest(*schemas.EXTRACT_COLUMNS).cast("string").alias("digest")
    by_snapshot = stored_df.groupBy(
        "collection", F.col("snapshot_date").cast("string").alias("day")
    )
    return by_snapshot.agg(F.count("*").alias("size"), digest)


@dataclass(frozen=True)
class ExtractArchive:
    """Extracts partitioned by date and collection, plus a copy of each collection's latest one.

    Every change creates a new version, and one manifest commits dated and latest extracts
    atomically. Existing data is untouched, so a change can safely fail at any point or be computed
    from the archive itself. Earlier versions stay readable because the archive deletes nothing::

        manifests/00000001.json
        dated/write=<id>/snapshot_date=2023-01-09/collection=iv
        latest/write=<id>/snapshot_date=2023-01-09/collection=iv

    Concurrent writers may write different dates. If two write the same date, the later commit
    raises ``ConcurrentCommitError``. The manifest also holds each extract's control totals.
    """

    spark: SparkSession
    root: str

    @property
    def _manifests(self) -> ManifestLog:
        return ManifestLog(Location(self.spark, self.root) / "manifests")

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._manifests.version()

    def dated(self, version: int | None = None) -> DataFrame:
        """Read all extracts at the current or given version, isolated from later commits."""
        return self._read(_DATED, self._dated_entries(version))

    def latest(self, version: int | None = None) -> DataFrame:
        """Read the copy of each collection's latest extract at the current or given version."""
        return self._read(_LATEST, _entries(self._manifests.read(version), _LATEST))

    def add(self, extracts_df: DataFrame) -> int:
        """Write dated extracts, fully overwriting each date they contain. Returns the version."""
        return self._commit(extracts_df, self.version())

    def replace_date(self, extract_df: DataFrame, snapshot_date: date) -> int:
        """Overwrite one date with the given extract, even if it is empty. Returns the version."""
        dated_df = extract_df.withColumn("snapshot_date", F.lit(snapshot_date))
        return self._commit(
            dated_df, self.version(), [f"snapshot_date={snapshot_date.isoformat()}"]
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Replace all extracts with the result of applying ``transform``. Returns the version.

        The commit fails if another writer has changed any date in the meantime.
        """
        version = self.version()
        days = {entry.day for entry in self._dated_entries(version)}
        return self._commit(transform(self.dated(version)), version, days, alone=True)

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> int:
        """Rewrite dates that have many small files into fewer files. Returns the version.

        Each write task produces a file for every extract it has rows of. Compaction rebalances a
        small extract into one task and a large one into as many as its size requires. Nothing is
        committed unless all control totals match, so corruption is never made permanent.
        """
        version = self.version()
        manifest = self._manifests.read(version)

        def needs_compaction(entry: _ArchiveEntry) -> bool:
            folder = self._folder(_DATED, entry.path)
            return folder.count("part-*") > 1 + folder.size() // small_file_bytes

        dated_entries = _entries(manifest, _DATED)
        if not (
            days := {entry.day for entry in dated_entries if needs_compaction(entry)}
        ):
            return version
        to_compact = {entry for entry in dated_entries if entry.day in days}
        written_totals = self._write_dated(
            self._read(_DATED, to_compact).hint("rebalance", *_SNAPSHOT_KEY)
        )
        totals_by_key = {entry.key: totals for entry, totals in written_totals.items()}
        for entry in to_compact:
            if manifest.get(_TOTALS, {}).get(entry.path) not in (
                None,
                totals_by_key.get(entry.key),
            ):
                raise OSError(f"{self._folder(_DATED, entry.path).path} is damaged")
        return self._switch(written_totals, version, days)

    def restore(self, version: int) -> int:
        """Roll back to an earlier version by committing it as a new one. No data is copied.

        Raises ``FileNotFoundError`` if any of that version's folders have since been deleted.
        """
        manifest = self._manifests.read(version)
        for kind in (_DATED, _LATEST):
            if missing_entries := _entries(manifest, kind) - self._remaining(
                manifest, kind
            ):
                raise FileNotFoundError(
                    self._folder(kind, min(missing_entries).path).path
                )
        return self._manifests.commit(manifest, self.version())

    def changes(self, from_version: int, to_version: int | None = None) -> DataFrame:
        """Return the rows that differ between two versions, with the net ``change`` in their count.

        Extracts shared by both versions are not read.
        """
        before = self._dated_entries(from_version)
        after = self._dated_entries(to_version)
        deltas_df = union_by_name(
            self._read(_DATED, entries).withColumn("change", F.lit(sign))
            for entries, sign in ((before - after, -1), (after - before, 1))
        )
        net_df = deltas_df.groupBy(*schemas.EXTRACT_ROWS.names).agg(
            F.sum("change").alias("change")
        )
        return net_df.filter("change != 0")

    def audit(self, version: int | None = None) -> DataFrame:
        """Read every ``copy`` of every extract and verify it against its committed control totals.

        The ``status`` is ``intact``, ``damaged`` if a row or a value differs, or ``lost`` if no row
        can be read. It is ``unknown`` if the manifest has no totals.
        """
        manifest = self._manifests.read(version)
        dated_entries = _entries(manifest, _DATED)
        totals = manifest.get(_TOTALS, {})
        expected_totals = [
            dict(
                zip(("collection", "day"), entry.key),
                copy=kind,
                totals=totals.get(entry.path),
            )
            for kind, entries in (
                (_DATED, dated_entries),
                (_LATEST, _newest(dated_entries)),
            )
            for entry in entries
        ]
        literal = F.from_json(
            F.lit(json.dumps(expected_totals)),
            f"array<struct<{_EXPECTED_TOTALS_SCHEMA}>>",
        )
        actual_df = union_by_name(
            _compute_control_totals(
                self._read(
                    kind, self._remaining(manifest, kind), ignoreCorruptFiles=True
                )
            ).withColumn("copy", F.lit(kind))
            for kind in (_DATED, _LATEST)
        )
        expected_df = self.spark.range(1, numPartitions=1).select(F.inline(literal))
        return lookup(expected_df, actual_df, ["copy", "collection", "day"]).selectExpr(
            "copy",
            "collection",
            "date(day) AS snapshot_date",
            "totals.size AS expected_rows",
            "nvl(size, 0) AS found_rows",
            """CASE WHEN size IS NULL THEN 'lost' WHEN totals IS NULL THEN 'unknown'
                WHEN totals = struct(size, digest) THEN 'intact' ELSE 'damaged' END AS status""",
        )

    def unused_folders(self, retained_versions: int = 1) -> list[str]:
        """List folders that no retained version references: replaced data and uncommitted writes.

        They are safe to delete only while no job is writing to the archive.
        """
        current_version, unused_paths = self.version(), []
        retained_manifests = [
            *map(
                self._manifests.read,
                range(
                    max(current_version - retained_versions, 0) + 1, current_version + 1
                ),
            )
        ]
        for kind in (_DATED, _LATEST):
            referenced = {
                entry.write
                for manifest in retained_manifests
                for entry in _entries(manifest, kind)
            }
            folder = Location(self.spark, self.root) / kind
            unused_paths += [
                (folder / n).path
                for n in folder.matching("write=*")
                if n not in referenced
            ]
        return unused_paths

    def inventory(self, version: int | None = None) -> DataFrame:
        """Compute control totals of the stored data per collection and date."""
        version = self.version() if version is None else version
        dated_df = (
            self.dated(version)
            .groupBy(*_SNAPSHOT_KEY)
            .agg(
                F.date_format("snapshot_date", "yy-MM-dd").alias("run_stamp"),
                F.count("*").alias("row_count"),
                F.count_distinct("idn").alias("title_count"),
                F.sum(F.length(F.concat_ws("", "titel", "stuecktitel"))).alias(
                    "text_length"
                ),
            )
        )
        latest_df = (
            self.latest(version)
            .groupBy(*_SNAPSHOT_KEY)
            .agg(F.count("*").alias("latest_rows"))
        )
        return lookup(dated_df, latest_df, _SNAPSHOT_KEY)

    def _folder(self, kind: str, path: str) -> Location:
        return Location(self.spark, self.root) / kind / path

    def _dated_entries(self, version: int | None) -> set[_ArchiveEntry]:
        return _entries(self._manifests.read(version), _DATED)

    def _remaining(self, manifest: dict, kind: str) -> set[_ArchiveEntry]:
        return {
            e for e in _entries(manifest, kind) if self._folder(kind, e.path).exists()
        }

    def _commit(
        self,
        df: DataFrame,
        base_version: int,
        overwrite_days: Iterable[str] = (),
        alone: bool = False,
    ) -> int:
        written_totals = self._write_dated(df)
        days = {*overwrite_days, *(entry.day for entry in written_totals)}
        return self._switch(written_totals, base_version, days, alone)

    def _switch(
        self,
        written_totals: dict[_ArchiveEntry, dict],
        base_version: int,
        days: set[str],
        alone: bool = False,
    ) -> int:
        """Commit written extracts for ``days``, retrying after concurrent changes to other days."""
        base_entries = self._dated_entries(base_version)
        while True:
            manifest = self._next_manifest(
                self._manifests.read(base_version), written_totals, days
            )
            try:
                return self._manifests.commit(manifest, base_version)
            except ConcurrentCommitError:
                previous_base, base_version = base_version, self.version()
                changed_days = {
                    entry.day
                    for entry in base_entries ^ self._dated_entries(base_version)
                }
                if alone or base_version == previous_base or changed_days & days:
                    raise

    def _next_manifest(
        self, manifest: dict, written_totals: dict[_ArchiveEntry, dict], days: set[str]
    ) -> dict:
        """Build the manifest with ``days`` replaced, writing any latest copies it needs."""
        old_entries = _entries(manifest, _DATED)
        old_totals = manifest.get(_TOTALS, {})
        dated_totals = {
            e: old_totals.get(e.path) for e in old_entries if e.day not in days
        } | written_totals

        unchanged = {
            entry.collection for entry in _newest(dated_totals) & _newest(old_entries)
        }
        latest_entries = {
            entry
            for entry in _entries(manifest, _LATEST)
            if entry.collection in unchanged
        }
        if to_copy := _newest(dated_totals) - _newest(old_entries):
            latest_entries |= self._write(_LATEST, self._read(_DATED, to_copy))
        return {
            _DATED: sorted(entry.path for entry in dated_totals),
            _LATEST: sorted(entry.path for entry in latest_entries),
            _TOTALS: {
                entry.path: dated_totals[entry] for entry in sorted(dated_totals)
            },
        }

    def _write_dated(self, df: DataFrame) -> dict[_ArchiveEntry, dict]:
        """Write extracts, read them back and return the control totals of each."""
        written_entries = self._write(_DATED, df)
        totals = _compute_control_totals(self._read(_DATED, written_entries)).collect()
        totals_by_key = {
            (t.collection, t.day): {"size": t.size, "digest": t.digest} for t in totals
        }
        return {entry: totals_by_key[entry.key] for entry in written_entries}

    def _write(self, kind: str, df: DataFrame) -> set[_ArchiveEntry]:
        name = f"write={uuid.uuid4()}"
        folder = self._folder(kind, name)
        writer = (
            df.selectExpr(*schemas.EXTRACT_ROWS.names).to(schemas.EXTRACT_ROWS).write
        )
        writer.partitionBy("snapshot_date", "collection").parquet(folder.path)
        return {
            _ArchiveEntry(name, day, collection)
            for day in folder.matching("snapshot_date=*")
            for collection in (folder / day).matching("collection=*")
        }

    def _read(
        self, kind: str, entries: Collection[_ArchiveEntry], **options: bool
    ) -> DataFrame:
        base_path = f"{self.root}/{kind}"
        reader = self.spark.read.schema(schemas.EXTRACT_ROWS).options(**options)
        if entries:
            reader = reader.option("basePath", base_path)
        stored_df = reader.parquet(
            *("/".join([base_path, *entry]) for entry in sorted(entries))
        )
        return stored_df.selectExpr(*schemas.EXTRACT_ROWS.names)


def compare_row_counts(
    archive: ExtractArchive, from_version: int, to_version: int
) -> DataFrame:
    """Count the dated and latest extract rows in two versions, per collection and date."""
    tables = {
        "rows_before": archive.dated(from_version),
        "rows_after": archive.dated(to_version),
        "latest_before": archive.latest(from_version),
        "latest_after": archive.latest(to_version),
    }
    combined_df = union_by_name(
        df.select(*_SNAPSHOT_KEY, F.lit(name).alias("table"))
        for name, df in tables.items()
    )
    return combined_df.groupBy(*_SNAPSHOT_KEY).agg(
        *[F.count_if(F.col("table") == n).alias(n) for n in tables]
    )
