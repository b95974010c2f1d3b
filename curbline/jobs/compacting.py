"""Compact the small files produced by appends, merges and micro-batches.

Files of at least half the target size are skipped, as are partitions with only one small file.
The rest are bin-packed up to the target size, and each bin is rewritten by one task. The cost
therefore scales with the small files rather than the table, and large partitions are split across
tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit

from curbline.functions.names import quoted
from curbline.operators.differences import Checksum, observe_checksum, diff_rows
from curbline.operators.joins import look_up
from curbline.sources.literals import create_small_dataframe
from curbline.sources.scratch import scratch_scope
from curbline.sources.warehouse import BuildError, Table, Warehouse

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20
# Maximum number of files replaced per commit. Earlier commits are kept if a later one fails.
FILES_PER_CHANGE = 10_000
# Minimum weight per row for bin packing. Duplicate rows compress to almost nothing but still take
# time to process.
_MIN_ROW_BYTES = 4

_FILE_KEY_COLUMNS = ["_partition", "_file"]

# Identifies a file by (partition value as a string, file name).
FileKey = tuple[str | None, str]


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    files_after: int


def compact(
    warehouse: Warehouse, name: str, target_bytes: int = TARGET_BYTES
) -> CompactionReport:
    """Compact a table's small files, preserving its schema and rows, including duplicates.

    New files are verified against the originals before replacing them, and the table stays
    consistent and readable if the job fails at any point. Merging removes per-file footers, so
    output files may still be small. Passes repeat until the file count stops decreasing, which
    makes a second run a no-op.
    """
    if target_bytes <= 0:
        raise ValueError("the target size must be positive")
    table = warehouse.table(name)
    if table.require().origin != "batch":
        raise BuildError(f"the files of {table} belong to a stream or to someone else")
    table.recover()
    file_counts = [_count_files(table)]
    while len(file_counts) == 1 or file_counts[-1] < file_counts[-2]:
        small_files = _find_small_files(table, target_bytes)
        while sizes := dict(islice(small_files, FILES_PER_CHANGE)):
            row_counts = _count_rows(table, list(sizes))
            if bins := list(
                _bin_pack_files(_estimate_file_weights(sizes, row_counts), target_bytes)
            ):
                with scratch_scope(table.spark):
                    _rewrite(table, bins, row_counts)
        file_counts.append(_count_files(table))
    log.info("compacted %s from %d files to %d", table, file_counts[0], file_counts[-1])
    return CompactionReport(file_counts[0], file_counts[-1])


def _count_files(table: Table) -> int:
    return sum(len(sizes) for _, sizes in table.files())


def _find_small_files(table: Table, target_bytes: int) -> Iterator[tuple[FileKey, int]]:
    """Yield (file key, size in bytes) for small files in partitions that have more than one."""
    for partition, sizes in table.files():
        small_files = {
            (partition, name): size
            for name, size in sizes.items()
            if 2 * size < target_bytes
        }
        if len(small_files) > 1:
            yield from small_files.items()


def _count_rows(table: Table, files: list[FileKey]) -> dict[FileKey, int]:
    rows = (
        _read_with_file_key(table, files).groupBy(_FILE_KEY_COLUMNS).count().collect()
    )
    row_counts = {(partition, name): count for partition, name, count in rows}
    return {file: row_counts.get(file, 0) for file in files}


def _estimate_file_weights(
    sizes: dict[FileKey, int], row_counts: dict[FileKey, int]
) -> dict[FileKey, int]:
    return {
        file: max(size, row_counts[file] * _MIN_ROW_BYTES)
        for file, size in sizes.items()
    }


def _bin_pack_files(
    weights: dict[FileKey, int], target_bytes: int
) -> Iterator[list[FileKey]]:
    small_files = (
        file for file, weight in weights.items() if 2 * weight < target_bytes
    )
    for _, partition_files in groupby(small_files, key=lambda file: file[0]):
        bin_files, bin_weight = [], 0
        for file in partition_files:
            if bin_weight + weights[file] > target_bytes:
                yield bin_files
                bin_files, bin_weight = [], 0
            bin_files.append(file)
            bin_weight += weights[file]
        if len(bin_files) > 1:
            yield bin_files


def _read_with_file_key(table: Table, files: list[FileKey]) -> DataFrame:
    """Read ``files``, adding each row's partition value and source file name as columns."""
    partition_column = table.require().partition_by
    partition_value = col(quoted(partition_column)) if partition_column else lit(None)
    key_exprs = [partition_value.cast("string"), col("_metadata.file_name")]
    return table.read_files(files).withColumns(dict(zip(_FILE_KEY_COLUMNS, key_exprs)))


def _rewrite(
    table: Table, bins: list[list[FileKey]], row_counts: dict[FileKey, int]
) -> None:
    """Merge the files in each bin, computing the source checksum in the same scan."""
    assignments = [
        (*file, bin_id) for bin_id, files in enumerate(bins) for file in files
    ]
    plan_df = create_small_dataframe(
        table.spark, assignments, "_partition string, _file string, _bin int"
    )
    files = [assignment[:2] for assignment in assignments]
    keyed_df = _read_with_file_key(table, files)
    observation = Observation()
    source_df = keyed_df.drop(*_FILE_KEY_COLUMNS)
    row_count = sum(row_counts[file] for file in files)
    observed_df = observe_checksum(keyed_df, source_df.columns, observation)
    binned_df = look_up(observed_df, plan_df, _FILE_KEY_COLUMNS, "inner", len(files))

    def verify(written_df: DataFrame) -> None:
        positional_names = [f"column{index}" for index in range(len(source_df.columns))]
        old_df = source_df.toDF(*positional_names)
        new_df = written_df.toDF(*positional_names)
        if not diff_rows(
            old_df, new_df, 1, _checksum_if_complete(observation, row_count)
        ).isEmpty():
            raise BuildError(
                f"the compacted files of {table} do not hold the same rows"
            )

    compacted_df = binned_df.repartitionById(len(bins), "_bin").drop(
        *_FILE_KEY_COLUMNS, "_bin"
    )
    table.rewrite_files(compacted_df, files, verify)


def _checksum_if_complete(observation: Observation, size: int) -> Checksum | None:
    """Return the checksum if it covers exactly ``size`` rows. Retried tasks are double-counted."""
    try:
        metrics = observation.get
    except Py4JJavaError:
        # Spark drops the observation when the query produces no rows.
        return None
    is_complete = metrics.get("rows") == size and None not in metrics.values()
    return Checksum(**metrics) if is_complete else None
