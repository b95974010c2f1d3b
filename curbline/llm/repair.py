"""Repair conversations into an optional system turn followed by user/assistant pairs.

The minimum-cost repair depends only on each row's role and fault, so every conversation is reduced
to a signature of those, and ``repair_graph`` solves the distinct signatures. Signatures are
range-partitioned by their reversed value to colocate shared suffixes: only the single path of nodes
that straddles a batch boundary is solved twice.

No task collects a whole conversation. Long conversations are numbered in slices and solved in
segments, and only 16 weights per segment are brought together to choose the boundary states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    reverse,
    rtrim,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    upper,
    when,
)

from curbline.llm import arrays
from curbline.llm.arrays import Batches
from curbline.llm.frames import grouped_by, text_or_empty, working_space
from curbline.llm.repair_graph import (
    UNUSABLE_SYMBOL,
    EditCosts,
    SuffixGraph,
    choose_routes,
)
from curbline.operators.joins import salted_join
from curbline.operators.ordered import Ordering
from curbline.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
SEGMENT_ROWS = 1024

_WHITE_SPACE = " \t\n\v\f\r"
# Approximate number of segments of one conversation that a task assigns row positions to.
_SEGMENTS_PER_SLICE = 8
# Target total number of signature symbols solved in one suffix graph.
_GRAPH_SYMBOLS = 2**18
# Each row takes at most two insertions followed by its own edit.
_STEPS_PER_ROW = 3


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation's roles match ``(s?(ua)+)?``.

    The pattern applies to role initials. Rows within a ``conv_id`` are ordered by ``turn``, nulls
    first, with ties broken by ``role`` and ``text``. A row's ``fault`` is the first that applies:
    blank, duplicate (same role and text as an earlier row), or truncated (does not end in one of
    ``.!?``). Blank and duplicate rows are always deleted.

    Each output row has ``conv_id``, an ascending ``step``, its ``edit`` and ``cost``, and a turn:

    - K keeps a row, D deletes it and R reassigns its ``role``. These carry the row's ``turn``,
      ``text``, ``original_role`` and ``fault``, plus ``was_illegal`` (invalid role transition from
      the previous row) and ``is_new_turn`` (first row with this turn number).
    - I inserts a turn with a ``role`` and an empty ``text``.

    Cost ties are broken by the lexicographically smallest sequence of edit codes. The rows that are
    not deleted form the repaired conversation. Null roles and texts are treated as empty, rows with
    a null ``conv_id`` are dropped, a repeated row counts as a duplicate, and empty input gives
    empty output. Texts and conversations may have any length. Other columns are ignored.
    """
    if segment_rows < 1:
        raise ValueError("a segment needs at least one row")
    normalized = turns.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *map(text_or_empty, ("role", "text")),
    ).filter("conv_id IS NOT NULL")
    with working_space(turns.sparkSession) as persist_result:
        numbered = materialize(
            _with_row_positions(normalized, segment_rows * _SEGMENTS_PER_SLICE)
        )
        segments = materialize(_compute_segment_signatures(numbered, segment_rows))
        steps = _steps(_audits(segments, costs), segment_rows)
        return persist_result(_build_edits(numbered, steps, costs))


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the conversations with ``edits`` applied. Turn numbers ascend but have gaps."""
    return edits.filter("edit != 'D'").selectExpr(
        "conv_id", "step AS turn", "role", "text"
    )


def summarize_repairs(edits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate fault counts, total ``cost`` and any ``extra_aggs`` per conversation.

    ``gaps`` counts the turn numbers missing between the minimum and maximum turn, or is null on
    64-bit overflow. ``illegal`` counts adjacent rows whose role initials are not su, ua or au.
    """
    gap_count_sql = (
        "CAST(max(turn) AS decimal(20,0)) - min(turn) + 1 - count_if(is_new_turn)"
    )
    return edits.groupBy("conv_id").agg(
        expr(f"try_cast(coalesce({gap_count_sql}, 0) AS bigint)").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("was_illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        *extra_aggs,
    )


def _with_row_positions(turns: DataFrame, slice_rows: int) -> DataFrame:
    """Add a zero-based ``position`` and flags that compare each row with the previous one."""
    ordering = Ordering(["conv_id"], ["turn", "role", "text"], slice_rows)

    def add_window_columns(ordered: DataFrame) -> DataFrame:
        lag_struct = struct("turn", _role_initial().alias("initial"))
        ordered = ordering.with_previous(ordered, "before", lag_struct)
        return ordering.with_running_sum(ordered, "position", lit(1))

    role_transition = concat("before.initial", _role_initial())
    return ordering.apply(turns, add_window_columns).select(
        *turns.columns,
        (col("position") - 1).alias("position"),
        coalesce(~role_transition.isin("su", "ua", "au"), lit(False)).alias(
            "was_illegal"
        ),
        expr("turn IS NOT NULL AND NOT turn <=> before.turn AS is_new_turn"),
    )


def _compute_segment_signatures(numbered: DataFrame, segment_rows: int) -> DataFrame:
    """Compute the ``signature`` of each ``segment``. Duplicate texts are detected by SHA-256."""
    role = when(_role_initial().isin("s", "u", "a"), _role_initial()).otherwise("o")
    symbol = when(_last_non_whitespace_char().isin(".", "!", "?"), role).otherwise(
        upper(role)
    )
    usable = (
        numbered.filter(_last_non_whitespace_char() != "")
        .groupBy("conv_id", "role", unhex(sha2("text", 256)), symbol.alias("symbol"))
        .agg(F.min("position").alias("position"))
    )
    join_keys = ["conv_id", "position"]
    symbols = numbered.select(join_keys).join(
        usable.select(*join_keys, "symbol"), join_keys, "left"
    )
    entry = struct("position", coalesce("symbol", lit(UNUSABLE_SYMBOL)).alias("symbol"))
    segments = symbols.groupBy(
        "conv_id", expr(f"position div {segment_rows} AS segment")
    )
    sorted_entries = array_sort(collect_list(entry))
    return segments.agg(array_join(sorted_entries["symbol"], "").alias("signature"))


def _audits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's ``signature`` and its part of the optimal edit script (``audit``)."""
    graph = SuffixGraph(costs)

    @arrays.task
    def solve_signatures(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, "signature", _GRAPH_SYMBOLS):
            yield from graph.solve(batch["signature"])

    @arrays.task
    def select_routes(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "conv_id"):
            yield choose_routes(batch, costs)

    reversed_signature = reverse("signature")
    signatures = segments.select("signature").distinct()
    solutions = materialize(
        signatures.repartitionByRange(reversed_signature)
        .sortWithinPartitions(reversed_signature)
        .mapInArrow(
            solve_signatures,
            "signature string, weights array<long>, audits array<string>",
        )
        .withColumn("solution", monotonically_increasing_id())
    )
    weighted = salted_join(segments, solutions.drop("audits"), ["signature"], "inner")
    sorted_segments = grouped_by(weighted.drop("signature"), "conv_id", "segment")
    route_schema = (
        "conv_id long, segment long, solution long, route int, closing string"
    )
    routes = materialize(sorted_segments.mapInArrow(select_routes, route_schema))
    return salted_join(
        routes, solutions.drop("weights"), ["solution"], "inner"
    ).selectExpr("conv_id", "segment", "signature", "audits[route] || closing AS audit")


def _steps(audits: DataFrame, segment_rows: int) -> DataFrame:
    """Explode the audits into one row per edit code (``letter``).

    ``position`` identifies the edited row, or the following row for an insertion.
    """
    row_edits = regexp_extract_all("audit", lit("[IJ]*[^IJ]|[IJ]+"), 0)
    exploded = audits.select("*", posexplode(row_edits).alias("index", "move")).select(
        "conv_id",
        expr(f"segment * {segment_rows} + index AS position"),
        expr("substr(signature, index + 1, 1) AS symbol"),
        posexplode(split("move", "")).alias("offset", "letter"),
    )
    return exploded.withColumn("step", expr(f"position * {_STEPS_PER_ROW} + offset"))


def _build_edits(numbered: DataFrame, steps: DataFrame, costs: EditCosts) -> DataFrame:
    edit_code = col("letter")
    symbol = col("symbol")
    fault = (
        when(_last_non_whitespace_char() == "", "blank")
        .when(symbol == UNUSABLE_SYMBOL, "duplicate")
        .when(symbol == upper(symbol), "truncated")
    )
    row_edits = steps.filter(~edit_code.isin("I", "J")).join(
        numbered, ["conv_id", "position"]
    )
    insertions = steps.filter(edit_code.isin("I", "J")).withColumn("text", lit(""))
    edit = translate(edit_code, "JS", "IR")
    truncation_cost = when(col("fault") == "truncated", costs.truncated).otherwise(0)
    cost = (
        when(edit == "D", costs.delete)
        .when(edit == "I", costs.insert)
        .when(edit == "R", truncation_cost + costs.rerole)
        .otherwise(truncation_cost)
    )
    new_role = when(edit_code.isin("I", "R"), "user").when(
        edit_code.isin("J", "S"), "assistant"
    )
    edits = row_edits.withColumn("fault", fault).unionByName(
        insertions, allowMissingColumns=True
    )
    return edits.select(
        "conv_id",
        "step",
        edit.alias("edit"),
        cost.cast("long").alias("cost"),
        coalesce(new_role, "role").alias("role"),
        "text",
        "turn",
        col("role").alias("original_role"),
        "fault",
        "was_illegal",
        "is_new_turn",
    )


def _role_initial() -> Column:
    return substring("role", 1, 1)


def _last_non_whitespace_char() -> Column:
    """Return the last non-whitespace character of ``text``, or an empty string if there is none."""
    return substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
