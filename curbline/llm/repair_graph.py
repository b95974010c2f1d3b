"""Find minimum-cost edits for conversation signatures by dynamic programming on a suffix graph.

A signature has one symbol per row of a conversation, or of a segment of a long one. A valid
conversation matches the grammar ``(s?(ua)+)?`` over role initials. Signatures are processed right
to left: a node is a symbol plus its successor node, so signatures with a common suffix share nodes.
Each node's cost-to-go and best audit are computed once per route, where a route is a pair of
grammar states: the state on entering the node and the state passed on to the next segment.

An audit is an edit script with one letter per edit: D deletes a row, K keeps it, I and J insert a
user and an assistant turn, and R and S reassign a row to those roles. Cost ties are broken by the
lexicographically smallest audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.arrays import flat_bytes, to_list_array, run_bounds

# x marks a row that must be deleted; s, u, a and o are the system, user, assistant and other roles.
# Uppercase marks a truncated row.
UNUSABLE_SYMBOL = "x"
SYMBOLS = "xsuaoSUAO"

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_NUM_ROUTES = len(_STATES) ** 2
# The insertions needed to complete a conversation, indexed by its final state.
_CLOSING_EDITS = ("", "IJ", "J", "")
_INFINITE_COST = 2**56


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type and the penalty for retaining a truncated row. Keep is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "costs must not be negative, and an insertion must cost something"
            )


class SuffixGraph:
    """Solves signatures in batches, sharing nodes between common suffixes within a batch."""

    def __init__(self, costs: EditCosts):
        transitions = [
            _best_transitions(symbol, state, costs)
            for symbol, state in product(SYMBOLS, _STATES)
        ]
        audits, edit_costs, targets = zip(
            *(option for options in transitions for option in options)
        )
        self._audits = pa.array(audits)
        self._prices = np.reshape(edit_costs, (len(SYMBOLS), len(_STATES), -1))
        self._targets = np.reshape(targets, self._prices.shape)
        self._codes = np.array([SYMBOLS.find(chr(byte)) for byte in range(256)])

    def solve(self, signatures: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield each non-empty ``signature`` with the ``audits`` and ``weights`` of its routes.

        A weight is the cost times the number of states, plus the audit's lexicographic rank among
        those with the same entry state. None of those audits is a prefix of another, so the ranks
        also order the concatenated audits of whole conversations.
        """
        data, offsets = flat_bytes(signatures)
        lengths = np.diff(offsets)
        rows = np.flatnonzero(np.diff(offsets))
        nodes = np.zeros(len(rows), np.int64)
        cost_to_go = np.where(np.eye(len(_STATES), dtype=bool), 0, _INFINITE_COST)[None]
        audits = pa.repeat("", _NUM_ROUTES)
        for depth in range(1, lengths.max(initial=0) + 1):
            symbols = self._codes[data[offsets[rows + 1] - depth]]
            keys, nodes = np.unique(nodes * len(SYMBOLS) + symbols, return_inverse=True)
            cost_to_go, audits = self._solve_nodes(
                *np.divmod(keys, len(SYMBOLS)), cost_to_go, audits
            )
            is_done = lengths[rows] == depth
            if is_done.any():
                yield _build_route_batch(
                    signatures.take(rows[is_done]), nodes[is_done], cost_to_go, audits
                )
            rows, nodes = rows[~is_done], nodes[~is_done]

    def _solve_nodes(
        self,
        successors: np.ndarray,
        symbols: np.ndarray,
        cost_to_go: np.ndarray,
        audits: pa.Array,
    ) -> tuple[np.ndarray, pa.Array]:
        """Compute the cost-to-go and audits of one level of nodes from their successors.

        Transitions are sorted by audit, so ``argmin`` breaks cost ties lexicographically.
        """
        successor_costs = cost_to_go[successors[:, None, None], self._targets[symbols]]
        total_costs = self._prices[symbols][..., None] + successor_costs
        best_transition = total_costs.argmin(axis=2)
        node, entry_state, exit_state = np.indices(best_transition.shape)
        transition_idx = np.ravel_multi_index(
            (symbols[node], entry_state, best_transition), self._prices.shape
        )
        next_state = self._targets.flat[transition_idx]
        suffix_idx = np.ravel_multi_index(
            (successors[node], next_state, exit_state), cost_to_go.shape
        )
        node_audits = pc.binary_join_element_wise(
            self._audits.take(transition_idx.ravel()),
            audits.take(suffix_idx.ravel()),
            "",
        )
        return np.minimum(total_costs.min(axis=2), _INFINITE_COST), node_audits


def choose_routes(segments: pa.RecordBatch, costs: EditCosts) -> pa.RecordBatch:
    """Choose each segment's ``route`` and the ``closing`` edits of each conversation's last one.

    ``segments`` must hold complete conversations in segment order, with their ``weights``. A
    backward pass computes the cost-to-go, and a forward pass traces the optimal path.
    """
    num_states = len(_STATES)
    weights = (
        segments["weights"].flatten().to_numpy().reshape(-1, num_states, num_states)
    )
    bounds = run_bounds(segments["conv_id"].to_numpy())
    order = np.argsort(-np.diff(bounds))
    starts = bounds[order]
    counts = np.diff(bounds)[order]
    levels = [starts[: np.searchsorted(-counts, -n)] + n for n in range(counts[0])]

    cost_to_go = np.tile(
        [len(closing) * costs.insert for closing in _CLOSING_EDITS], (len(starts), 1)
    )
    best_exits = np.empty((len(weights), num_states), np.int8)
    for rows in reversed(levels):
        totals = weights[rows] + cost_to_go[: len(rows), None] * num_states
        best_exits[rows], cost_to_go[: len(rows)] = (
            totals.argmin(axis=2),
            totals.min(axis=2) // num_states,
        )

    state = np.full(len(starts), _START)
    routes = np.empty(len(weights), np.int32)
    for rows in levels:
        exit_state = best_exits[rows, state[: len(rows)]]
        routes[rows], state[: len(rows)] = (
            state[: len(rows)] * num_states + exit_state,
            exit_state,
        )
    final_states = np.full(len(weights), _START)
    final_states[starts + counts - 1] = state
    with_routes = segments.drop_columns(["weights"]).append_column(
        "route", pa.array(routes)
    )
    return with_routes.append_column(
        "closing", pa.array(_CLOSING_EDITS).take(final_states)
    )


def _best_transitions(
    symbol: str, state: int, costs: EditCosts
) -> list[tuple[str, int, int]]:
    """Return the cheapest way to consume one row and reach each target state.

    The result is a list of (audit, cost, state), sorted by audit. At most two turns are inserted
    before the row, since a third would only return to the state reached by the first.
    """
    best = dict.fromkeys(_STATES, (_INFINITE_COST, ""))
    insertions = ""
    truncation_cost = costs.truncated * symbol.isupper()
    for num_inserts in range(3):
        expected_role, insert_code, rerole_code = (
            "aJS" if state == _AFTER_USER else "uIR"
        )
        next_state = _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER
        edits = [("D", costs.delete, state)]
        if symbol.lower() == expected_role:
            edits.append(("K", truncation_cost, next_state))
        elif symbol != UNUSABLE_SYMBOL:
            edits.append((rerole_code, costs.rerole + truncation_cost, next_state))
        if symbol.lower() == "s" and state == _START:
            edits.append(("K", truncation_cost, _AFTER_SYSTEM))
        for edit_code, cost, target in edits:
            best[target] = min(
                best[target],
                (num_inserts * costs.insert + cost, insertions + edit_code),
            )
        insertions = insertions + insert_code
        state = next_state
    return sorted((audit, cost, target) for target, (cost, audit) in best.items())


def _build_route_batch(
    signatures: pa.Array, nodes: np.ndarray, cost_to_go: np.ndarray, audits: pa.Array
) -> pa.RecordBatch:
    audits = audits.take(
        (nodes[:, None] * _NUM_ROUTES + np.arange(_NUM_ROUTES)).ravel()
    )
    ranks = pc.rank(audits).to_numpy().reshape(-1, len(_STATES))
    weights = (
        cost_to_go[nodes].ravel() * len(_STATES) + ranks.argsort().argsort().ravel()
    )
    offsets = np.arange(len(nodes) + 1) * _NUM_ROUTES
    columns = {
        "weights": to_list_array(weights, offsets),
        "audits": to_list_array(audits, offsets),
    }
    return pa.record_batch({"signature": signatures, **columns})
