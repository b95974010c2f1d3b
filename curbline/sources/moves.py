"""Crash-recoverable renames within a table directory, backed by a write-ahead log.

Spark's dynamic partition overwrite deletes a partition before renaming its replacement into place.
A merge rewrites partitions from their own rows, so a crash between those steps would lose the data
permanently. This module logs the renames before applying them and never deletes anything.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from curbline.sources.folders import Folder

_PENDING_FILE = "_pending.json"
# On an object store a rename is a copy, which is almost entirely I/O wait.
_MAX_CONCURRENT_RENAMES = 16


def commit_moves(folder: Folder, moves: list[tuple[str, str]], record_as: str) -> None:
    """Log and apply renames within ``folder``, then archive the log at ``record_as``.

    A rename may target the source path of an earlier one, but must not otherwise depend on it.
    """
    folder.write_text(_PENDING_FILE, json.dumps([*moves, (_PENDING_FILE, record_as)]))
    apply_pending_moves(folder)


def has_pending_moves(folder: Folder) -> bool:
    return folder.holds(_PENDING_FILE)


def read_pending_moves(folder: Folder) -> list[Sequence[str]]:
    """Return an unfinished commit's renames, applied or not. The last one archives the log."""
    return json.loads(folder.read_text(_PENDING_FILE))


def apply_pending_moves(folder: Folder) -> None:
    """Apply any renames that are still pending. Only the folder's single writer may call this."""
    if not has_pending_moves(folder):
        return

    def apply_move(move: Sequence[str]) -> None:
        source, target = move
        if folder.holds(source) and not folder.holds(target):
            folder.move(source, target)

    *moves, archive_move = read_pending_moves(folder)
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for batch in _batch_independent_moves(moves):
            list(pool.map(apply_move, batch))
    apply_move(archive_move)


def _batch_independent_moves(
    moves: list[Sequence[str]],
) -> Iterator[list[Sequence[str]]]:
    """Yield batches of renames that can run concurrently, as none targets another's source."""
    batch, batch_sources = [], set()
    for source, target in moves:
        if target in batch_sources:
            yield batch
            batch, batch_sources = [], set()
        batch.append((source, target))
        batch_sources.add(source)
    yield batch
