"""Tests that concurrent renames give the same result as sequential ones, even if interrupted."""

import threading

import pytest

from curbline.sources import moves
from curbline.sources.folders import Folder

NAMES = [f"part{number}" for number in range(40)]
SWAP_MOVES = [
    *((name, f"old/{name}") for name in NAMES),
    *((f"new/{name}", name) for name in NAMES),
]


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    (tmp_path / "new").mkdir()
    for name in NAMES:
        (tmp_path / name).write_text(f"old {name}")
        (tmp_path / "new" / name).write_text(f"new {name}")
    return Folder(spark, str(tmp_path))


def assert_swapped(path) -> None:
    assert [(path / name).read_text() for name in NAMES] == [
        f"new {name}" for name in NAMES
    ]
    assert [(path / "old" / n).read_text() for n in NAMES] == [
        f"old {name}" for name in NAMES
    ]


def test_renames_run_concurrently(folder, tmp_path, monkeypatch):
    original_move = Folder.move
    barrier = threading.Barrier(4, timeout=20)

    def move_with_barrier(folder: Folder, source: str, target: str) -> None:
        if source in NAMES[:4]:
            barrier.wait()
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", move_with_barrier)
    moves.commit_moves(folder, SWAP_MOVES, record_as="done.json")
    assert_swapped(tmp_path)
    assert not moves.has_pending_moves(folder)


@pytest.mark.parametrize("failing", ["part0", "part39", "new/part0", "new/part39"])
def test_apply_pending_moves_recovers_from_failed_rename(
    folder, tmp_path, monkeypatch, failing
):
    original_move = Folder.move

    def failing_move(folder: Folder, source: str, target: str) -> None:
        if source == failing:
            raise OSError(source)
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", failing_move)
        moves.commit_moves(folder, SWAP_MOVES, record_as="done.json")
    assert moves.has_pending_moves(folder)
    moves.apply_pending_moves(folder)
    assert_swapped(tmp_path)
