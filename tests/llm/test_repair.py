"""Test conversation repair against an exhaustive edit search. All conversations are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from curbline.llm.queries import repair_digests
from curbline.llm.repair import (
    FAULTS,
    repair_conversations,
    repaired_turns,
    summarize_repairs,
)
from curbline.llm.repair_graph import EditCosts, SuffixGraph, choose_routes
from tests.llm.samples import collect_by_key, table

ROLES = ["system", "user", "assistant"]


def detect_turn_error(role: str, text: str, seen_turns: set) -> str | None:
    stripped = text.strip(" \t\n\v\f\r")
    if not stripped:
        return "blank"
    if (role, text) in seen_turns:
        return "duplicate"
    return None if stripped[-1] in ".!?" else "truncated"


def find_best_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the optimal (cost, audit, turns) for (role, text, fault) rows by best-first search."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ROLES[1:]]
        if position < len(rows):
            role, text, fault = rows[position]
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (costs.rerole + penalty, "R", 1, [(new_role, text)])
                    for new_role in ROLES[1:]
                ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + op, position + consumed, (*turns, *added)),
            )


def report(conv_id: int, rows: list[tuple]) -> dict:
    """Return the expected digest for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    labeled_turns, seen_turns = [], set()
    for _, role, text in rows:
        labeled_turns.append((role, text, detect_turn_error(role, text, seen_turns)))
        seen_turns.add((role, text))
    turn_ids = {turn for turn, _, _ in rows} - {None}
    transitions = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, turns = find_best_repair(labeled_turns)
    return {
        "conv_id": conv_id,
        "gaps": max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0,
        **{fault: sum(row[2] == fault for row in labeled_turns) for fault in FAULTS},
        "illegal": sum(
            transition not in ("su", "ua", "au") for transition in transitions
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    }


def compute_expected_reports(rows: list[tuple]) -> dict:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {n: report(n, turns) for n, turns in turns_by_conv.items() if n is not None}


def make_conversations_df(spark, rows: list[tuple]):
    string_type, long_type = pa.string(), pa.int64()
    df = table(
        spark,
        rows,
        conv_id=long_type,
        turn=long_type,
        role=string_type,
        text=string_type,
    )
    return df.withColumns(
        {name: lit(0) for name in ("step", "edit", "before", "_slice")}
    )


def generate_malformed_conversation(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    texts = [
        None,
        "",
        " \t\n",
        "Yes.",
        "Yes. \n",
        "cut o",
        "Wie?",
        "\u00a0",
        "a:b\nuser:c!",
    ]
    return [
        (
            conv_id,
            rng.choice([None, n // 2, n, n, 2 * n]),
            rng.choice([*ROLES, *ROLES[1:] * 3, None, "tool", "User", "admin"]),
            rng.choice([rng.choice(texts), f"Turn {n}.", f"Turn {n}.", f"turn {n}"]),
        )
        for n in range(num_turns)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 0, 2, 9)]
)
@pytest.mark.parametrize("segment_rows", [1, 2, 9])
def test_audit_is_optimal_for_all_short_signatures(costs, segment_rows):
    turn_by_symbol = {
        "x": ("user", "", "blank"),
        **{role[0]: (role, ".", None) for role in (*ROLES, "other")},
        **{
            role[0].upper(): (role, "-", "truncated")
            for role in ("system", "assistant")
        },
    }
    signatures = [
        "".join(s) for n in range(1, 5) for s in product(turn_by_symbol, repeat=n)
    ]
    segments = [
        (conv_id, signature[start : start + segment_rows])
        for conv_id, signature in enumerate(signatures)
        for start in range(0, len(signature), segment_rows)
    ]
    batches = SuffixGraph(costs).solve(pa.array({segment for _, segment in segments}))
    solutions = {
        row["signature"]: row for batch in batches for row in batch.to_pylist()
    }
    weight_rows = [
        {"conv_id": n, "weights": solutions[segment]["weights"]}
        for n, segment in segments
    ]
    routes = choose_routes(pa.RecordBatch.from_pylist(weight_rows), costs).to_pylist()
    audits = defaultdict(str)
    for (conv_id, segment), row in zip(segments, routes):
        audits[conv_id] += solutions[segment]["audits"][row["route"]] + row["closing"]
    for conv_id, signature in enumerate(signatures):
        _, expected, _ = find_best_repair(
            [turn_by_symbol[symbol] for symbol in signature], costs
        )
        assert (
            audits[conv_id].replace("J", "I").replace("S", "R") == expected
        ), signature


def test_signatures_with_common_suffix_share_nodes(monkeypatch):
    graph, node_counts = SuffixGraph(EditCosts()), []
    solve_nodes = graph._solve_nodes

    def spy_solve_nodes(successors, *args):
        node_counts.append(len(successors))
        return solve_nodes(successors, *args)

    monkeypatch.setattr(graph, "_solve_nodes", spy_solve_nodes)
    signatures = ["uaua", "suaua", "xuaua", "ua", "uUa"]
    list(graph.solve(pa.array(signatures)))
    assert sum(node_counts) == len(
        {s[start:] for s in signatures for start in range(len(s))}
    )


def test_repair_matches_hand_computed_edits(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "human", "Hello?"),
        (1, 1, "human", "Hello?"),
        (1, 2, "assistant", "Good morning"),
        (1, 4, "assistant", " "),
        (1, 7, "user", "Bye!"),
    ]
    edits_df = repair_conversations(make_conversations_df(spark, rows))
    assert edits_df.orderBy("step").select(
        "edit", "role", "text", "fault", "cost"
    ).collect() == [
        ("K", "system", "Be brief.", None, 0),
        ("R", "user", "Hello?", None, 3),
        ("D", "human", "Hello?", "duplicate", 4),
        ("K", "assistant", "Good morning", "truncated", 3),
        ("D", "assistant", " ", "blank", 4),
        ("K", "user", "Bye!", None, 0),
        ("I", "assistant", "", None, 3),
    ]
    assert summarize_repairs(edits_df).collect() == [(1, 3, 1, 1, 1, 4, 17)]
    assert [
        row.role[0] for row in repaired_turns(edits_df).orderBy("turn").collect()
    ] == [*"suaua"]


@pytest.mark.parametrize("segment_rows", [1024, 5])
def test_repairs_malformed_conversations_with_skewed_key(spark, segment_rows):
    rng = random.Random(6)
    rows = [
        row
        for n in range(150)
        for row in generate_malformed_conversation(rng, n, rng.randint(1, 12))
    ]
    rows += [
        *generate_malformed_conversation(rng, -1, 500),
        *generate_malformed_conversation(rng, None, 3),
        *[(-2, 3, "user", "Again.")] * 120,
    ]
    rows += [
        (-3, 0, "user", "long " * 400_000),
        (-3, 1, "assistant", "." + " " * 100_000),
    ]
    turns_df = make_conversations_df(spark, rows)
    conv_ids_df = turns_df.select("conv_id").dropna().union(spark.range(900, 901))
    digests_df = repair_digests(
        repair_conversations(turns_df, segment_rows=segment_rows), conv_ids_df
    )
    assert collect_by_key(digests_df, "conv_id") == compute_expected_reports(rows) | {
        900: report(900, [])
    }


def test_empty_input_produces_no_digests(spark):
    turns_df = make_conversations_df(spark, [])
    assert repair_digests(repair_conversations(turns_df), turns_df).count() == 0


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
