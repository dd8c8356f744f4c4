"""Releases: sets of tables that are published atomically and whose files never change or move.

Each release is written to its own folder under `<root>/releases`. A small pointer file lists the
published releases and the folder of each of their tables. Pointer files are immutable: each commit
takes the next sequence number, which only one writer can claim, and the highest number is current.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from tillbook.sources.storage import Storage

RELEASES = "releases"

_POINTERS_FOLDER = "_pointers"
_WHOLE = ""
_FOLDER_PATTERN = re.compile(r"([0-9]+)-[0-9a-f]{32}")

# Cleanup callbacks for release folders created by this process. No other folders are ever deleted.
_removers: dict[str, Callable[..., None]] = {}


class UnknownReleaseError(LookupError):
    """The release has expired, was aborted, or does not exist yet."""


class ReleaseConflictError(RuntimeError):
    """A table was republished while a draft was being built from an older version of it."""


@dataclass(frozen=True)
class _Pointer:
    """Table folders by release. Drafts numbered `closed` or lower can never be published."""

    sequence: int = 0
    releases: dict[int, dict[str, str]] = field(default_factory=dict)
    closed: int = 0

    @property
    def current(self) -> int:
        return max(self.releases, default=0)


class ReleaseStore:
    """Manages the releases of one lake. Tables are identified as `<layer>/<table>`."""

    def __init__(self, storage: Storage, lake_root: str):
        self._storage = storage
        self._root = f"{lake_root}/{RELEASES}"
        self._last_seen = _Pointer()

    def numbers(self) -> list[int]:
        """Return the published, unexpired release numbers. The last is the current release."""
        return sorted(self._pointer().releases)

    def locations(self, number: int | None = None) -> dict[str, str]:
        """Return the table locations of a release, defaulting to the current one, if any."""
        pointer = self._pointer()
        if number is None:
            return self._locations(pointer.releases.get(pointer.current, {}))
        return self._locations(self._finished(pointer, number))

    def begin(self) -> str:
        """Create a draft folder. Aborted drafts keep their numbers until they are deleted."""
        number = max(self._pointer().current, *self._folders().values(), 0) + 1
        folder = f"{number}-{uuid.uuid4().hex}"
        _removers[folder] = self._storage.make_new_folder(
            self.path(folder), temporary=False
        )
        return folder

    def path(self, folder: str) -> str:
        return f"{self._root}/{folder}"

    def discard(self, folder: str) -> None:
        """Delete a draft created by this process."""
        _removers[folder]()

    def publish(self, folder: str, based_on: Mapping[str, str] | None = None) -> None:
        """Publish a draft, inheriting any tables it does not contain from the previous release.

        If a newer release was published first, the draft takes the next release number. Raises
        `ReleaseConflictError` if the current location of any of its tables differs from `based_on`.
        """
        draft_number = int(_FOLDER_PATTERN.fullmatch(folder)[1])
        draft_tables = dict.fromkeys(self._tables_in(folder), folder)

        def add_draft(old: _Pointer) -> tuple[dict, int]:
            if draft_number <= old.closed:
                raise UnknownReleaseError(
                    f"release {draft_number} was expired as broken"
                )
            folders = old.releases.get(old.current, {})
            for table, location in self._locations(folders).items():
                if (
                    based_on is not None
                    and table in draft_tables
                    and based_on.get(table) != location
                ):
                    raise ReleaseConflictError(
                        f"{table} has been released anew meanwhile"
                    )
            return (
                old.releases
                | {max(draft_number, old.current + 1): folders | draft_tables},
                old.closed,
            )

        self._advance(add_draft)

    def restore(self, number: int) -> int:
        """Republish an earlier release without copying data and return the new release number.

        As with any release, tables it does not contain are inherited from the current one.
        """

        def add_restored_release(old: _Pointer) -> tuple[dict, int]:
            restored = self._finished(old, number)
            next_number = max(old.current, *self._folders().values(), 0) + 1
            return (
                old.releases | {next_number: old.releases[old.current] | restored},
                old.closed,
            )

        return self._advance(add_restored_release).current

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest `keep` releases, along with any superseded drafts.

        Tables that no retained release references are deleted if this process wrote them. The
        remaining unreferenced folders are returned for the storage retention job to delete.
        """
        if keep < 1:
            raise ValueError("the current release has to be kept")

        def retain_latest(old: _Pointer) -> tuple[dict, int]:
            return dict(sorted(old.releases.items())[-keep:]), old.current

        pointer = self._advance(retain_latest)
        orphaned_paths = []
        referenced = {
            entry for tables in pointer.releases.values() for entry in tables.items()
        }
        for folder, draft_number in self._folders().items():
            if draft_number > pointer.closed:
                continue
            tables = self._tables_in(folder)
            unreferenced = [
                table for table in tables if (table, folder) not in referenced
            ]
            for subpath in [_WHOLE] if unreferenced == tables else unreferenced:
                if folder in _removers:
                    _removers[folder](subpath)
                else:
                    orphaned_paths.append(f"{self.path(folder)}/{subpath}".rstrip("/"))
        return orphaned_paths

    def _finished(self, pointer: _Pointer, number: int) -> dict[str, str]:
        if number not in pointer.releases:
            raise UnknownReleaseError(
                f"{self._root} holds no finished release {number}"
            )
        return pointer.releases[number]

    def _tables_in(self, folder: str) -> list[str]:
        root = self.path(folder)
        list_dir = self._storage.children
        layers = list_dir(root)
        return [
            f"{layer}/{table}"
            for layer in layers
            for table in list_dir(f"{root}/{layer}")
        ]

    def _locations(self, folders: Mapping[str, str]) -> dict[str, str]:
        return {
            table: f"{self.path(folder)}/{table}" for table, folder in folders.items()
        }

    def _folders(self) -> dict[str, int]:
        """Map each release folder in storage to its original draft number."""
        matches = map(_FOLDER_PATTERN.fullmatch, self._storage.children(self._root))
        return {match[0]: int(match[1]) for match in matches if match}

    def _advance(self, update_fn: Callable[[_Pointer], tuple[dict, int]]) -> _Pointer:
        """Commit the next pointer, retrying on the latest state if another writer commits first."""
        while True:
            old = self._pointer()
            new = _Pointer(old.sequence + 1, *update_fn(old))
            if (new.releases, new.closed) == (old.releases, old.closed):
                return old
            payload = json.dumps(
                {"releases": new.releases, "closed": new.closed}, indent=1
            )
            with suppress(FileExistsError):
                self._storage.create_text(self._pointer_file(new.sequence), payload)
                return new

    def _pointer(self) -> _Pointer:
        cached = self._last_seen
        if cached.sequence and not self._storage.exists(
            self._pointer_file(cached.sequence + 1)
        ):
            return cached
        names = self._storage.children(f"{self._root}/{_POINTERS_FOLDER}")
        sequence = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
        if sequence:
            payload = json.loads(self._storage.read_text(self._pointer_file(sequence)))
            releases = {
                int(number): tables for number, tables in payload["releases"].items()
            }
            cached = self._last_seen = _Pointer(sequence, releases, payload["closed"])
        return cached

    def _pointer_file(self, sequence: int) -> str:
        return f"{self._root}/{_POINTERS_FOLDER}/{sequence:08}.json"
