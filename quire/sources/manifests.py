"""Atomic multi-table commits: write new data alongside the old, then publish a manifest.

Data is written once to a uniquely named folder and is immutable. A manifest is a small, numbered
JSON file that lists the folders in one version. Manifests are created atomically, so readers never
see a partial change, and a writer can safely read the data it is replacing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from quire.sources.files import Location

_VERSION_DIGITS = 8


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since this change's base version."""


@dataclass(frozen=True)
class ManifestLog:
    """A folder of versioned manifests. Version 0 is the empty state before the first commit.

    All manifests except the latest can safely be deleted.
    """

    folder: Location

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:0{_VERSION_DIGITS}d}.json"

    def version(self) -> int:
        """Return the latest version number."""
        file_names = self.folder.matching(f"{'[0-9]' * _VERSION_DIGITS}.json")
        return int(file_names[-1][:_VERSION_DIGITS]) if file_names else 0

    def read(self, version: int | None = None) -> dict:
        """Read the manifest for ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        if version and not self._file(version).exists():
            raise LookupError(f"{self.folder.path} has no version {version}")
        return json.loads(self._file(version).read()) if version else {}

    def commit(self, manifest: dict, based_on: int) -> int:
        """Commit ``manifest`` as version ``based_on + 1`` and return that number; raise on conflict."""
        conflict_error = ConcurrentCommitError(
            f"{self.folder.path} has left version {based_on}"
        )
        if self.version() != based_on:
            raise conflict_error
        try:
            self._file(based_on + 1).write(
                json.dumps(manifest, indent=1).encode(), replace=False
            )
        except FileExistsError as exc:
            raise conflict_error from exc
        return based_on + 1
