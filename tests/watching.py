"""Test helpers for recording which files a job's queries read."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class InputFileRecorder:
    """Record the input files of each executed query."""

    def __init__(self):
        self.queries: list[list[str]] = []

    def of(self, *substrings: str) -> int:
        """Count the queries that read a file whose path contains all ``substrings``."""
        return sum(
            any(all(substring in path for substring in substrings) for path in paths)
            for paths in self.queries
        )


@contextmanager
def watched_reads() -> Iterator[InputFileRecorder]:
    recorder = InputFileRecorder()

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df_or_writer, *args):
            df = (
                df_or_writer._df
                if isinstance(df_or_writer, DataFrameWriter)
                else df_or_writer
            )
            recorder.queries.append(df.inputFiles())
            return action(df_or_writer, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", wrap_action(DataFrameWriter.parquet))
        for name in ("collect", "count", "isEmpty"):
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        yield recorder
