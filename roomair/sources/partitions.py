"""Partition directory management and atomic multi-partition overwrite for a table.

New data is written once, already partitioned, to a staging directory under ``_pending``. A marker file
commits it, and the directories are then swapped by renaming. Once the marker exists, readers see the new
data whether or not it has been moved, and the next writer completes any interrupted swap. Existing data
is never deleted: old directories are moved to ``_replaced`` so that a bad load can be rolled back.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from roomair.sources.folders import Location

PARTITION_COLUMN = "part"
_PENDING, _REPLACED = "_pending", "_replaced"
_STAGED = "rows"
_EMPTIED = "emptied.json"
_FINISHED = "finished"


def list_partition_dirs(parent: Location) -> dict[int, str]:
    """Map each partition ID under ``parent`` to its directory path."""
    prefix = f"{PARTITION_COLUMN}="
    return {
        int(name[len(prefix) :]): f"{parent.path}/{name}"
        for name in parent.names()
        if name.startswith(prefix)
    }


class Partitions:
    """Manages the partitions of the table at ``location``. Concurrent writers are not supported."""

    def __init__(self, location: Location):
        self.location = location

    def settled(self) -> bool:
        """Return True if no swap is pending, so the table directory can be scanned directly."""
        return self._unfinished_stage() is None

    def folders(self) -> dict[int, str]:
        """Map each partition ID to the directory holding its latest committed data."""
        live_dirs = list_partition_dirs(self.location)
        staging_dir = self._unfinished_stage()
        if staging_dir is None:
            return live_dirs
        retained_ids = live_dirs.keys() - self._emptied(staging_dir)
        return {
            partition: live_dirs[partition] for partition in retained_ids
        } | list_partition_dirs(staging_dir / _STAGED)

    @contextmanager
    def replacing(self, partitions: Collection[int]) -> Iterator[Location]:
        """Yield a staging location and commit it on success. Any of ``partitions`` not written there are emptied."""
        self.settle()
        with (self.location / _PENDING).scratch() as staging_dir:
            yield staging_dir / _STAGED
            staged_ids = list_partition_dirs(staging_dir / _STAGED).keys()
            if (
                unexpected_ids := staged_ids - set(partitions)
            ) and unexpected_ids & self.folders().keys():
                raise ValueError(
                    f"New rows fall in partitions that were not to be replaced: {sorted(unexpected_ids)}"
                )
            (staging_dir / _EMPTIED).write_text(
                json.dumps(sorted(set(partitions) - staged_ids))
            )
            self._swap(staging_dir)

    def settle(self) -> None:
        """Finish a swap that an earlier run committed but did not complete."""
        if staging_dir := self._unfinished_stage():
            self._swap(staging_dir)
            (staging_dir / _FINISHED).write_text("")

    def _swap(self, staging_dir: Location) -> None:
        """Move staged partitions into place. Safe to retry, because a moved partition is no longer staged."""
        staged_dirs = list_partition_dirs(staging_dir / _STAGED)
        live_dirs = list_partition_dirs(self.location)
        stale_ids = live_dirs.keys() & (staged_dirs.keys() | self._emptied(staging_dir))
        (self.location / _REPLACED / staging_dir.name).take_in(
            live_dirs[partition] for partition in stale_ids
        )
        self.location.take_in(staged_dirs.values())

    def _emptied(self, staging_dir: Location) -> set[int]:
        return set(json.loads((staging_dir / _EMPTIED).read_text()))

    def _unfinished_stage(self) -> Location | None:
        pending_dir = self.location / _PENDING
        for name in pending_dir.names():
            markers = (pending_dir / name).names()
            if _EMPTIED in markers and _FINISHED not in markers:
                return pending_dir / name
        return None
