"""Split text files into records, allowing multiple tasks to read each file in parallel.

A CSV field may contain line breaks, so a task cannot tell whether its first line starts a record.
Spark's own reader therefore assigns such a file to a single task, and an unbalanced quote consumes
the records after it. This module reads the lines in parallel first. Only lines with an odd number
of quotes can open or close a multiline record, and only those records' lines are shuffled to be
reassembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from curbline.operators.joins import look_up, union_all
from curbline.operators.ordered import Ordering
from curbline.sources.scratch import materialize, materialize_with_count

# RFC 4180 syntax: a field is either unquoted, or quoted with embedded quotes escaped by doubling.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\\n]*+)'
_OPEN_QUOTE_PATTERN = f'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\\z'
_CLOSE_QUOTE_PATTERN = f'^{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\\r?\\z'

_LINE_KEY_COLUMNS = ["file", "line"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``text`` of each line at ``path``, with its ``file`` and 1-based ``line`` number.

    Each task numbers its own lines. The result is materialized, and the numbers are then offset by
    the line count of the file's preceding blocks.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("number"),
            col("value").alias("text"),
        )
    )
    running_count = F.sum(count("*")).over(Window.partitionBy("file").orderBy("block"))
    blocks_df = lines_df.groupBy("file", "block").agg(
        (running_count - F.max("number")).alias("shift")
    )
    offsets_df, block_count = materialize_with_count(blocks_df)
    joined_df = look_up(lines_df, offsets_df, ["file", "block"], "inner", block_count)
    return joined_df.selectExpr("file", "number + shift AS line", "text")


def assemble_csv_records(lines_df: DataFrame, width: int, max_lines: int) -> DataFrame:
    """Merge lines that form one multiline record of ``width`` fields, keeping other lines as is.

    Lines are merged only if the result is well formed and spans at most ``max_lines``. A line with
    an unclosed quote therefore remains a separate record, as do the lines around it.
    """
    looks_complete = (_count_occurrences('"') % 2 == 0) & (
        _count_occurrences(",") >= width - 1
    )
    fragments_df = materialize(lines_df.filter(~looks_complete))
    span_lines_df = materialize(
        _explode_spans(_find_multiline_spans(fragments_df, max_lines))
    )
    # Lines inside a quoted field rarely look like complete records, so their keys can be broadcast.
    embedded_keys_df, embedded_count = materialize_with_count(
        span_lines_df.select(_LINE_KEY_COLUMNS).join(
            fragments_df, _LINE_KEY_COLUMNS, "anti"
        )
    )
    single_line_df = lines_df.filter(looks_complete)
    if embedded_count:
        fragments_df = fragments_df.unionByName(
            materialize(
                look_up(
                    single_line_df,
                    embedded_keys_df,
                    _LINE_KEY_COLUMNS,
                    "semi",
                    embedded_count,
                )
            )
        )
        single_line_df = look_up(
            single_line_df, embedded_keys_df, _LINE_KEY_COLUMNS, "anti", embedded_count
        )

    sorted_lines = array_sort(collect_list(struct("line", "text")))
    grouped_by_span = fragments_df.join(span_lines_df, _LINE_KEY_COLUMNS).groupBy(
        "file", "first", "last"
    )
    merged_df = grouped_by_span.agg(
        array_join(sorted_lines["text"], "\n").alias("text")
    )
    well_formed_df = materialize(
        merged_df.filter(size(parse_csv_fields(col("text"))) == width)
    )
    disjoint_df = _drop_overlapping_spans(well_formed_df)
    multiline_df = disjoint_df.selectExpr("file", "first AS line", "text")
    return union_all(
        [
            single_line_df,
            fragments_df.join(_explode_spans(disjoint_df), _LINE_KEY_COLUMNS, "anti"),
            multiline_df,
        ]
    )


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, or null if malformed. Only unquoted empty fields are null."""
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    raw_fields = when(~record.contains('"'), split(record, ",")).when(
        record.rlike(f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\\z"),
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    return transform(raw_fields, unquote)


def _find_multiline_spans(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each candidate multiline record.

    A candidate starts at a line that opens a quote, provided that the next line with an odd number
    of quotes closes it.
    """
    text = col("text")
    quote_flags = [
        text.rlike(_OPEN_QUOTE_PATTERN).alias("opens"),
        text.rlike(_CLOSE_QUOTE_PATTERN).alias("closes"),
    ]
    unbalanced_df = lines_df.filter(_count_occurrences('"') % 2 == 1).select(
        *_LINE_KEY_COLUMNS, *quote_flags
    )
    ordering = Ordering(["file"], ["line"])
    line_info = struct("line", "closes")
    with_next_df = ordering.apply(
        unbalanced_df, lambda df: ordering.with_next(df, "next", line_info)
    )
    return with_next_df.filter(
        f"opens AND next.closes AND next.line - line < {max_lines}"
    ).selectExpr("file", "line AS first", "next.line AS last")


def _count_occurrences(char: str) -> Column:
    return octet_length("text") - octet_length(replace("text", lit(char)))


def _explode_spans(spans_df: DataFrame) -> DataFrame:
    return spans_df.selectExpr(
        "file", "first", "last", "explode(sequence(first, last)) AS line"
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep every other span in each run of overlapping spans, starting with the first.

    Spans overlap when the same line can both end one span and start the next.
    """
    span_ends_df = spans_df.selectExpr("file", "last AS first", "true AS continues")
    flagged_df = spans_df.join(span_ends_df, ["file", "first"], "left")
    if flagged_df.filter("continues").isEmpty():
        return spans_df
    file_ordering = Ordering(["file"], ["first"])
    run_ordering = Ordering(["file", "run"], ["first"])
    is_run_start = expr("int(continues IS NULL)")
    runs_df = file_ordering.apply(
        flagged_df, lambda df: file_ordering.with_running_sum(df, "run", is_run_start)
    )
    numbered_df = run_ordering.apply(
        runs_df, lambda df: run_ordering.with_running_sum(df, "place", lit(1))
    )
    return materialize(numbered_df.filter("place % 2 = 1").select(spans_df.columns))
