"""Format conversations into training windows that fit a token budget, with a loss mask.

Each turn is serialized as ``<turn>role\\ntext</turn>\\n``. Only built-in DataFrame functions are
used, so no Python runs on the executors, and no task holds more than one slice or window of a
conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from curbline.llm.frames import text_or_empty
from curbline.operators.joins import null_safe_join
from curbline.operators.ordered import MAX_GROUP_ROWS, Ordering

OPEN, CLOSE = "<turn>", "</turn>\n"

# The system turn is replicated once per this many window numbers, which are joined in one task.
_WINDOWS_PER_PART = 256


def escape_markers(text: Column) -> Column:
    """Escape the turn markers in ``text``, and anything that looks like an escape sequence."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;"), "<(?=/?turn)", "&lt;"
    )


def unescape_markers(text: Column) -> Column:
    for escaped, unescaped in (("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&")):
        text = replace(text, lit(escaped), lit(unescaped))
    return text


def most_tokens(text: Column) -> Column:
    """Return the byte length, which bounds any byte-level tokenizer's count in any language."""
    return octet_length(text)


def format_windows(
    conversations: DataFrame,
    *,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = most_tokens,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Split ``conversations`` (conv_id, turn, role, text) into windows of consecutive whole turns.

    Each output row has ``conv_id``, a ``window`` number that increases through the conversation,
    the formatted ``text``, ``n_tokens``, ``n_repeated`` and ``loss_spans`` (start, end) in code
    points. Every turn is new in exactly one window. Later windows begin by repeating the
    conversation's leading system turn and up to ``history`` tokens of preceding turns,
    ``n_repeated`` turns in total. The loss mask covers only the text of new assistant turns. Turns
    are never truncated, so a window is ``over_budget`` if its single new turn plus the system turn
    exceeds ``budget``. The default ``count_tokens`` is a safe upper bound; a tighter estimate for
    your tokenizer packs the windows more fully.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns with a null number sort last. Rows with the same number are all kept, ordered by role and
    text. Other columns are ignored, and empty input returns an empty result.
    """
    turns_df = _with_token_offsets(conversations, count_tokens, max_group_rows)
    capacity = greatest(lit(budget) - col("system"), lit(1))
    overlap = least(lit(history), floor(capacity / 2))
    stride = when(col("total") <= capacity, capacity).otherwise(capacity - overlap)
    turns_df = turns_df.withColumns(
        {"room": capacity, "reach": overlap, "stride": stride}
    )

    # Split the token offsets into buckets of ``stride`` tokens and assign each turn to the bucket
    # it ends in. A turn that starts too early to fit with the rest of its bucket gets a separate
    # window. The first bucket maps to window 0 so that it stays with the system turn.
    bucket = "(greatest(end - 1, 0) div stride)"
    first_window = expr(
        f"IF({bucket} = 0, 0, 2 * {bucket} + IF(start < ({bucket} + 1) * stride - room, 0, 1))"
    )
    turns_df = turns_df.withColumn("own", first_window)
    last_window = expr("2 * ((least(start + room, total) - 1) div stride) + 1")
    is_history = expr("total > room AND NOT is_system AND end - start <= reach")
    window_ids = sequence(
        "own", when(is_history, greatest(last_window, "own")).otherwise(col("own"))
    )
    is_new = col("window") == col("own")

    def aggregate_new_turns(
        agg_func: Callable[[Column], Column], expression: str
    ) -> Column:
        return agg_func(when(is_new, expr(expression)))

    windows = (
        turns_df.withColumn("window", explode(window_ids))
        .groupBy("conv_id", "window")
        .agg(
            array_sort(collect_list(_turn_struct(is_new))).alias("turns"),
            greatest(
                aggregate_new_turns(F.min, "start - reach"),
                aggregate_new_turns(F.max, "end - room"),
            ).alias("earliest"),
        )
        .filter("earliest IS NOT NULL")
        .withColumn(
            "turns", expr("filter(turns, t -> t.is_new OR t.start >= earliest)")
        )
    )
    part_ids = expr(
        f"explode(sequence(0, (2 * (total div stride) + 1) div {_WINDOWS_PER_PART}))"
    )
    system_turns = turns_df.filter("is_system").select(
        "conv_id", part_ids.alias("part"), _turn_struct(lit(False)).alias("opening")
    )
    windows = windows.withColumn("part", expr(f"window div {_WINDOWS_PER_PART}"))
    windows = null_safe_join(windows, system_turns, ["conv_id", "part"], "left")
    window_turns = expr(
        "IF(opening IS NULL OR window = 0, turns, array_prepend(turns, opening))"
    )
    return _render_windows(windows.withColumn("turns", window_turns), budget)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text into its new ``turns`` (role, text) and its loss ``targets``."""

    def parse_turn(segment: Column) -> Column:
        header = substring_index(segment, "\n", 1)
        text = substr(segment, length(header) + 2)
        return struct(
            unescape_markers(substr(header, lit(len(OPEN) + 1))).alias("role"),
            unescape_markers(text).alias("text"),
        )

    segments = split("text", CLOSE)
    new_segments = F.slice(
        segments, col("n_repeated") + 1, size(segments) - col("n_repeated") - 1
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape_markers(
            substr("text", span.start + 1, span.end - span.start)
        ),
    )
    return windows.withColumns(
        {"turns": transform(new_segments, parse_turn), "targets": targets}
    )


def _with_token_offsets(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column],
    max_group_rows: int,
) -> DataFrame:
    """Add each turn's ``start`` and ``end`` token offsets, relative to the system turn's end."""
    turns_df = conversations.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    header = concat(
        lit(OPEN),
        replace(escape_markers(col("role")), lit("\n"), lit("&#10;")),
        lit("\n"),
    )
    token_count = count_tokens(concat(header, escape_markers(col("text")), lit(CLOSE)))
    turns_df = turns_df.withColumn("tokens", greatest(token_count.cast("long"), lit(1)))
    ordering = Ordering(
        ["conv_id"], ["unnumbered", "turn", "role", "text"], max_group_rows
    )
    is_system = expr("role = 'system' AND end = tokens")

    def add_token_sums(df: DataFrame) -> DataFrame:
        df = ordering.with_running_sum(df, "end", col("tokens"))
        df = ordering.with_group_sum(df, "total", col("tokens"))
        return ordering.with_group_sum(
            df, "system", when(is_system, col("tokens")).otherwise(0)
        )

    return ordering.apply(turns_df, add_token_sums).select(
        "conv_id",
        expr("end - tokens - system AS start"),
        expr("end - system AS end"),
        expr("total - system AS total"),
        "system",
        is_system.alias("is_system"),
        expr("role = 'assistant' AS is_target"),
        header.alias("header"),
        escape_markers(col("text")).alias("body"),
    )


def _turn_struct(is_new: Column) -> Column:
    return struct("start", "end", is_new.alias("is_new"), "is_target", "header", "body")


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + length(turn.header)
        end = start + length(turn.body)
        span = struct(start.alias("start"), end.alias("end"))
        is_loss_target = turn.is_new & turn.is_target
        spans = when(is_loss_target, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct((end + len(CLOSE)).alias("length"), spans.alias("spans"))

    initial_acc = expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    segments = transform(
        "turns", lambda turn: concat(turn.header, turn.body, lit(CLOSE))
    )
    return windows.select(
        "conv_id",
        "window",
        array_join(segments, "").alias("text"),
        expr("aggregate(turns, 0L, (sum, t) -> sum + t.end - t.start) AS n_tokens"),
        expr("size(filter(turns, t -> NOT t.is_new)) AS n_repeated"),
        aggregate("turns", initial_acc, accumulate_loss_spans).spans.alias(
            "loss_spans"
        ),
    ).withColumn("over_budget", col("n_tokens") > budget)
