"""Versioned, write-once outputs.

A job writes to a new folder and then publishes it with a small numbered manifest. Readers use the
latest manifest, so they never see a partial write, and an interrupted job leaves the previous
version current. A writer that publishes repeatedly, such as a stream, deletes its own folders once
no recent version references them. Folders from earlier runs are never deleted.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import SparkSession

from threadlens.sources import files

# Retention limit: a reader must finish with its version before this many newer ones are published.
KEPT_VERSIONS = 10


class VersionedOutput:
    """The published versions of one output under `root`. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_folders = files.ManagedFolders(spark, self.root)
        self._recent_folders: deque[Sequence[str]] = deque(maxlen=KEPT_VERSIONS)

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def new_folder(self) -> str:
        return self._own_folders.new()

    def count(self) -> int:
        """Count the published versions by binary search, since a stream can publish very many."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        low, high = 0, 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, lo=low, key=is_missing)

    def latest(self) -> dict | None:
        """Return the latest manifest, or `None` if nothing has been published."""
        count = self.count()
        return (
            files.read_json(self.spark, self._record_path(count - 1)) if count else None
        )

    def current(self) -> dict:
        """Return the latest manifest. Raises `FileNotFoundError` if there is none."""
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        return manifest

    def publish(self, folders: Sequence[str], **metadata) -> None:
        """Publish a new version whose manifest contains `folders` and any extra `metadata`."""
        manifest = {"folders": folders, **metadata}
        files.write_json(self.spark, self._record_path(self.count()), manifest)
        self._recent_folders.append(folders)
        self._own_folders.remove_all_but(set(chain(*self._recent_folders)))

    def _record_path(self, version: int) -> str:
        return self.path(f"_versions/{version:010d}.json")
