"""Tests for release isolation during publishing, concurrent writes, crashes and expiry."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import snapshot_files
from tillbook.sources import releases
from tillbook.sources.lake import SILVER, Lake
from tillbook.sources.releases import (
    RELEASES,
    ReleaseConflictError,
    UnknownReleaseError,
)


def write(lake: Lake, value: int, tables: str) -> None:
    for table in tables:
        lake.overwrite(
            lake.spark.range(value, value + 1, numPartitions=1), SILVER, table
        )


def release(lake: Lake, value: int, tables: str = "ab") -> None:
    with lake.release() as draft:
        write(draft, value, tables)


def simulate_release_crash(lake: Lake) -> None:
    with pytest.raises(SystemExit), lake.release() as draft:
        write(draft, -1, "a")
        raise SystemExit


def values(lake: Lake, release_number: int | None = None) -> list[int]:
    reader = Lake(lake.spark, lake.root).at(release_number)
    return [reader.read(SILVER, table).first().id for table in "ab"]


def list_release_folder_numbers(lake: Lake) -> list[int]:
    return sorted(
        int(path.name.split("-")[0]) for path in Path(lake.root, RELEASES).glob("*-*")
    )


def test_new_releases_leave_open_tables_snapshots_and_files_unchanged(lake):
    release(lake, 1)
    open_df = lake.read(SILVER, "a")
    snapshot = lake.at()
    files_before = snapshot_files(lake.root)
    release(lake, 2)
    release(lake, 3, "a")
    assert (open_df.first().id, snapshot.read(SILVER, "b").first().id) == (1, 1)
    assert (values(lake), values(lake, 2)) == ([3, 2], [2, 2])
    assert files_before.items() <= snapshot_files(lake.root).items()


@pytest.mark.parametrize("pointer_is_written", [False, True])
def test_release_is_atomic_when_pointer_write_fails(
    lake, monkeypatch, pointer_is_written
):
    def fail_on_pointer_write(path: str, text: str) -> None:
        if pointer_is_written or "_pointers" not in path:
            lake.storage.create_file(path, text.encode())
        if "_pointers" in path:
            raise OSError("planned")

    release(lake, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(lake.storage, "create_text", fail_on_pointer_write)
        release(lake, 2)
    assert values(lake) == [1 + pointer_is_written] * 2
    release(lake, 3, "a")
    assert values(lake) == [3, 1 + pointer_is_written]


def test_expiry_removes_old_and_aborted_releases(lake):
    release(lake, 1)
    release(lake, 2)
    simulate_release_crash(lake)
    open_df = lake.read(SILVER, "a")
    with pytest.raises(UnknownReleaseError):
        lake.at(3)
    release(lake, 4)
    assert (lake.releases.numbers(), list_release_folder_numbers(lake)) == (
        [1, 2, 4],
        [1, 2, 3, 4],
    )

    assert lake.expire(keep=2) == []
    assert (
        lake.releases.numbers() == list_release_folder_numbers(lake) == [2, 4]
        and open_df.first().id == 2
    )
    for expired_release in (1, 3):
        with pytest.raises(UnknownReleaseError):
            lake.at(expired_release)
    with pytest.raises(ValueError, match="current release"):
        lake.expire(keep=0)


def test_expiry_retains_inherited_tables_and_in_progress_draft(lake):
    release(lake, 1)
    release(lake, 2, "a")
    with lake.release() as draft:
        write(draft, 3, "a")
        lake.expire(keep=1)
    assert (values(lake), list_release_folder_numbers(lake)) == ([3, 1], [1, 2, 3])
    assert [
        table.name for table in Path(lake.root, RELEASES).glob(f"1-*/{SILVER}/*")
    ] == ["b"]


def test_expiry_lists_but_does_not_delete_output_of_earlier_runs(lake, monkeypatch):
    write(lake, 0, "a")
    release(lake, 1)
    simulate_release_crash(lake)
    files_before = snapshot_files(lake.root)
    monkeypatch.setattr(releases, "_removers", {})
    release(lake, 3)
    assert [Path(folder).name[0] for folder in lake.expire(keep=1)] == ["1", "2", "a"]
    assert (
        lake.releases.numbers() == [3]
        and files_before.items() <= snapshot_files(lake.root).items()
    )


def test_restore_is_zero_copy_and_survives_expiry(lake):
    release(lake, 1)
    release(lake, 2, "abc")
    simulate_release_crash(lake)
    open_df = lake.read(SILVER, "a")
    files_before = snapshot_files(lake.root)
    assert lake.releases.restore(1) == 4
    assert all(
        "_pointers" in name
        for name, _ in snapshot_files(lake.root).items() ^ files_before.items()
    )
    assert (values(lake), values(lake, 2), open_df.first().id) == ([1, 1], [2, 2], 2)

    lake.expire(keep=1)
    assert (values(lake), lake.read(SILVER, "c").first().id) == ([1, 1], 2)
    for unknown_release in (0, 1, 3, 9):
        with pytest.raises(UnknownReleaseError):
            lake.releases.restore(unknown_release)
    assert lake.releases.numbers() == [4]


def test_stale_rewrite_conflicts_with_restore(lake):
    release(lake, 1)
    release(lake, 2)
    snapshot = lake.at()
    with pytest.raises(ReleaseConflictError), lake.release(based_on=snapshot) as draft:
        draft.overwrite(snapshot.read(SILVER, "a"), SILVER, "a")
        lake.releases.restore(1)
    assert values(lake) == [1, 1]


def test_draft_publishes_after_concurrent_release_unless_expired(lake):
    with lake.release() as slow_draft:
        write(slow_draft, 1, "a")
        release(lake, 2, "b")
    assert (lake.releases.numbers(), values(lake)) == ([2, 3], [1, 2])

    with pytest.raises(
        UnknownReleaseError, match="as broken"
    ), lake.release() as slow_draft:
        write(slow_draft, 4, "a")
        release(lake, 5, "b")
        lake.expire(keep=1)
    assert values(lake) == [1, 5]


def test_stale_rewrite_conflicts_with_newer_release(lake):
    release(lake, 1)
    snapshot = lake.at()
    with pytest.raises(ReleaseConflictError), lake.release(based_on=snapshot) as draft:
        draft.overwrite(snapshot.read(SILVER, "a"), SILVER, "a")
        release(lake, 2)
    assert values(lake) == [2, 2]


def test_concurrent_writers_do_not_lose_tables(lake):
    def publish(table: str) -> None:
        writer = Lake(lake.spark, lake.root).releases
        folder = writer.begin()
        Path(writer.path(folder), SILVER, table).mkdir(parents=True)
        writer.publish(folder)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(publish, "abcdefgh"))
    assert sorted(lake.releases.locations()) == [
        f"{SILVER}/{table}" for table in "abcdefgh"
    ]
    assert len(lake.releases.numbers()) == 8


def test_released_table_is_immutable(lake):
    release(lake, 1)
    write(lake, 2, "a")
    assert (values(lake, 1), values(lake)) == ([1, 1], [2, 1])
    with pytest.raises(ValueError, match="never change"):
        lake.replace_partition(lake.spark.range(1), SILVER, "a", {"id": 0})
