"""A versioned folder that is replaced as a whole, so readers never see a mix of versions."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tidings.storage.folder import SUCCESS_MARKER, Folder

_DESCRIPTION, _SWAP = "_version.json", "swap.json"
# How long the live folder may be missing during a swap before the writer is assumed to have crashed.
PATIENCE_SECONDS = 10

RenameHook = Callable[[str, str], None]


class Version(NamedTuple):
    """Version metadata. ``homes`` maps each folder entry to the number of the version that owns it."""

    number: int
    homes: dict[str, int]
    properties: dict


class VersionedFolder:
    """A folder whose new versions are staged in ``<path>.history`` and then swapped in with two renames.

    Unchanged entries are moved, not copied, to the new version while neither version is live. If a rename fails,
    the earlier ones are rolled back; if the process crashes mid-swap, they are rolled back on the next access.

    A replaced version is retained in ``<path>.history/version-<number>`` until explicitly deleted. The exception is
    one this instance just wrote, which is dropped unless ``keep_versions`` is set. Concurrent writers are unsupported.
    """

    def __init__(self, spark: SparkSession, path: str, keep_versions: bool = False):
        self.live = Folder(spark, path)
        parent, _, self._name = self.live.qualified().rpartition("/")
        self._parent, self._history = Folder(spark, f"{parent}/."), Folder(
            spark, f"{parent}/{self._name}.history"
        )
        self._keep_versions = keep_versions
        self._own: tuple | None = None

    def current(self) -> Version | None:
        """Return the live version. A folder written by another tool is treated as a version with no properties."""
        self._recover()
        if self.live.has(_DESCRIPTION):
            return Version(**json.loads(self.live.read_text(_DESCRIPTION)))
        return (
            Version(max(self._retired(), default=-1) + 1, {}, {})
            if self.live.has("")
            else None
        )

    def versions(self) -> list[int]:
        """Return the numbers of the live version and of all retained versions that are still complete."""
        current = self._with_actual_entries()
        restorable = [
            number for number in self._retired() if self._if_complete(number, current)
        ]
        return sorted(restorable + ([current.number] if current else []))

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a staging folder for the next version. It is removed on exit unless it was published."""
        staging = Folder(self.live.spark, self._history / f"draft-{uuid.uuid4().hex}")
        try:
            yield staging
        finally:
            # After a failed rollback, the staging folder may still contain entries of the previous version.
            if self.live.has("") or not self._history.has(_SWAP):
                staging.remove()

    def publish(
        self,
        staging: Folder,
        properties: Mapping | None = None,
        kept: Collection[str] = (),
        before_rename: RenameHook | None = None,
    ) -> None:
        """Publish the staging folder as the live version, carrying over the ``kept`` entries of the current one."""
        previous = self._with_actual_entries()
        number = max([*self._retired(), previous.number if previous else 0]) + 1
        drop_previous = bool(previous and self._own) and self._own == (
            previous.number,
            self.live.extent(),
        )
        reused_entries = {name: previous.homes[name] for name in kept}
        owners = {
            name: number if drop_previous and owner == previous.number else owner
            for name, owner in reused_entries.items()
        }
        version = Version(
            number,
            owners | dict.fromkeys(_list_data_entries(staging), number),
            dict(properties or {}),
        )
        staging.publish_text(_DESCRIPTION, json.dumps(version._asdict()))

        self._swap(
            previous, staging.path.rpartition("/")[2], reused_entries, before_rename
        )
        if drop_previous:
            self._history.remove(_version_folder_name(previous.number))
        self._own = None if self._keep_versions else (number, self.live.extent())

    def restore(self, number: int) -> None:
        """Restore an earlier or later version using only renames. No version is created or deleted."""
        current = self._with_actual_entries()
        if current and current.number == number:
            return
        if not (target_version := self._if_complete(number, current)):
            raise ValueError(
                f"{self.live.path} has no version {number}; it has {self.versions()}"
            )
        self._own = None
        self._swap(current, _version_folder_name(number), target_version.homes, None)

    def _swap(
        self,
        previous: Version | None,
        incoming: str,
        required_entries: Mapping[str, int],
        before_rename: RenameHook | None,
    ) -> None:
        history = f"{self._name}.history"
        live_entries = previous.homes if previous else {}
        renames = (
            [(self._name, f"{history}/{_version_folder_name(previous.number)}")]
            if previous
            else []
        )
        for name, owner in sorted(live_entries.items() | required_entries.items()):
            source = _version_folder_name(
                previous.number if live_entries.get(name) == owner else owner
            )
            target = (
                incoming
                if required_entries.get(name) == owner
                else _version_folder_name(owner)
            )
            if source != target:
                self._history.create(target)
                renames.append(
                    (f"{history}/{source}/{name}", f"{history}/{target}/{name}")
                )
        renames.append((f"{history}/{incoming}", self._name))

        if previous and live_entries and not self.live.has(_DESCRIPTION):
            self.live.publish_text(_DESCRIPTION, json.dumps(previous._asdict()))
        self._close_earlier_swap()
        self._history.publish_text(_SWAP, json.dumps(renames))
        try:
            for source, target in renames:
                if before_rename:
                    before_rename(source, target)
                self._parent.move(source, target)
        except BaseException:
            self._undo(renames)
            self._history.remove(_SWAP)
            raise
        self._history.remove(_SWAP)
        self.live.spark.catalog.refreshByPath(self.live.path)

    def _undo(self, renames: list[tuple[str, str]]) -> None:
        for source, target in reversed(renames):
            if self._parent.has(target) and not self._parent.has(source):
                self._parent.move(target, source)

    def _recover(self) -> None:
        deadline = time.monotonic() + PATIENCE_SECONDS
        while not self.live.has("") and self._history.has(_SWAP):
            if time.monotonic() < deadline:
                time.sleep(0.1)
                continue
            renames = json.loads(self._history.read_text(_SWAP))
            if self._parent.has(renames[-1][0]):
                self._undo(renames)
            self._close_earlier_swap()

    def _close_earlier_swap(self) -> None:
        if self._history.has(_SWAP):
            self._history.move(_SWAP, f"interrupted-{uuid.uuid4().hex}.json")

    def _with_actual_entries(self) -> Version | None:
        if not (version := self.current()):
            return None
        names = _list_data_entries(self.live)
        return version._replace(
            homes={name: version.homes.get(name, version.number) for name in names}
        )

    def _retired(self) -> list[int]:
        return [
            int(name.partition("-")[2])
            for name in self._history.names()
            if name.startswith("version-")
        ]

    def _if_complete(self, number: int, current: Version | None) -> Version | None:
        metadata_path = f"{_version_folder_name(number)}/{_DESCRIPTION}"
        if not self._history.has(metadata_path):
            return None
        version = Version(**json.loads(self._history.read_text(metadata_path)))
        archived_entries = version.homes.items() - (
            current.homes.items() if current else set()
        )
        return (
            version
            if all(
                self._history.has(f"{_version_folder_name(owner)}/{name}")
                for name, owner in archived_entries
            )
            else None
        )


def _version_folder_name(number: int) -> str:
    return f"version-{number}"


def _list_data_entries(folder: Folder) -> list[str]:
    return [
        name for name in folder.names() if name not in (_DESCRIPTION, SUCCESS_MARKER)
    ]
