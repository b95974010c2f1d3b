import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import exact_repeats, seeding
from curbline.llm.chaining import (
    MatchRun,
    score_chains,
    edit_distance,
    compute_extensions,
)
from curbline.llm.passage_dedup import remove_passages, find_repeated_passages
from tests.llm.samples import (
    get_documents_by_id,
    documents,
    apply_random_edits,
    collect_by_key,
    generate_words,
    split_words,
    with_edge_case_rows,
)

SHORT_LISTS = st.lists(st.integers(0, 3), max_size=70)


def naive_edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@settings(deadline=None)
@given(SHORT_LISTS, SHORT_LISTS)
def test_edit_distance(left, right):
    assert edit_distance(left, right) == naive_edit_distance(left, right)


@settings(deadline=None)
@given(
    st.lists(
        st.builds(MatchRun, st.integers(0, 99), st.integers(0, 99), st.integers(3, 20)),
        min_size=1,
    )
)
def test_fenwick_tree_chain_scores_match_brute_force(runs):
    runs, expected = sorted(runs), []
    for run in runs:
        gaps = [(run.x - a.x - a.length + 2, run.y - a.y - a.length + 2) for a in runs]
        gains = [
            score - 0.25 * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= 0
        ]
        expected.append(run.length + max([0, *gains]))
    assert score_chains(runs, 0.25, 2)[0] == pytest.approx(expected)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=36, max_size=36))
def test_extensions_minimize_edits_and_end_on_matching_words(words):
    text, source = words[:12], words[12:]
    extensions = compute_extensions(np.array([text]).T, np.array([source]).T).of(0)
    for size in range(1, len(text) + 1):
        ends = [
            n + 1
            for n, word in enumerate(source[: size + 12])
            if word == text[size - 1]
        ]
        costs = {end: naive_edit_distance(text[:size], source[:end]) for end in ends}
        if costs:
            assert (
                extensions.edits[size]
                == costs[extensions.source_words[size]]
                == min(costs.values())
            )
        else:
            assert extensions.edits[size] > len(words)


def test_anchors_each_seed_to_its_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(seeding, "LOT_WORDS", 300)
    monkeypatch.setattr(seeding, "BUCKET_SEEDS", 200)
    rng = random.Random(20)
    first_occurrences = {}
    expected = []
    texts = [generate_words(rng, rng.randrange(120), vocabulary=6) for _ in range(80)]
    for doc_id, words in enumerate(texts, start=-5):
        for x in range(len(words) - 3):
            source_id, y = first_occurrences.setdefault(
                tuple(words[x : x + 4]), (doc_id, x)
            )
            expected += [(doc_id, x, source_id, y)] * (source_id != doc_id)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, start=-5)]
    materialized = seeding.materialize_word_hashes(
        documents(spark, rows).select("doc_id", "text")
    )
    packed_anchors = seeding.find_first_occurrence_anchors(
        *materialized, seed_words=4
    ).toArrow()
    anchor_batches = list(seeding.iter_anchors_by_lot(packed_anchors.to_batches()))
    assert (
        len(anchor_batches) > 10
        and sorted(np.concatenate(anchor_batches).tolist()) == expected
    )


def has_similar_passage(copy: list[str], source: list[str]) -> bool:
    """Return whether a span of 50+ words aligns at 80%+ identity with matching first and last words."""
    matches = [
        (x, y) for x, a in enumerate(copy) for y, b in enumerate(source) if a == b
    ]
    return any(
        edit_distance(copy[x : u + 1], source[y : v + 1]) <= (max(u - x, v - y) + 1) / 5
        for (x, y), (u, v) in product(matches, reversed(matches))
        if u - x >= 49 and v > y
    )


def measure_recall_by_case(spark, trials: int) -> dict[tuple, tuple[int, int]]:
    """Return (detected, expected) copy counts keyed by (excerpts precede source, length, edit percent)."""
    rng, texts, cases_by_pair = random.Random(21), [], {}
    for case in [*product((False, True), (50, 60, 100), (5, 10, 20))] * trials:
        has_excerpts, length, edit_percent = case
        source = generate_words(rng, length, vocabulary=10**9)
        copy = apply_random_edits(rng, source, length * edit_percent // 100)
        excerpts = [
            source[start : start + 40] for start in range(0, length - 20, 20)
        ] * has_excerpts
        texts += [
            generate_words(rng, 15) + words + generate_words(rng, 15)
            for words in (*excerpts, source, copy)
        ]
        if has_similar_passage(copy, source):
            cases_by_pair[len(texts) - 1, len(texts) - 2] = case
    docs = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    pairs = {
        (row.doc_id, row.source_id) for row in find_repeated_passages(docs).collect()
    }
    assert all(
        has_similar_passage(texts[copy], texts[source])
        for copy, source in pairs - {*cases_by_pair}
    )
    detected = Counter(case for pair, case in cases_by_pair.items() if pair in pairs)
    return {
        case: (detected[case], expected)
        for case, expected in sorted(Counter(cases_by_pair.values()).items())
    }


def test_recall_against_a_brute_force_aligner(spark):
    for case, (detected, expected) in measure_recall_by_case(spark, trials=100).items():
        assert detected >= 0.9 * expected > 10, case


def test_finds_and_removes_only_injected_passages(spark):
    rng = random.Random(7)
    source = generate_words(rng, 3000)
    boilerplate = generate_words(rng, 60)
    injected = [source[n * 60 : n * 60 + 50] for n in range(20)]
    injected += [
        apply_random_edits(rng, source[n * 150 : n * 150 + 140], 5)
        for n in range(10, 20)
    ] + [boilerplate] * 30
    negatives = [source[n * 60 : n * 60 + 49] for n in range(10)] + [[]] * 5
    texts = [source + boilerplate] + [
        generate_words(rng, 70) + words + generate_words(rng, 30)
        for words in injected + negatives
    ]
    rows = with_edge_case_rows([" ".join(words) for words in texts])
    words = {
        doc_id: split_words(text) for doc_id, text in get_documents_by_id(rows).items()
    }
    ids = list(words)

    docs = documents(spark, rows)
    passages_df = find_repeated_passages(docs)
    actual = collect_by_key(passages_df)
    assert set(actual) == set(ids[1 : 1 + len(injected)])
    for doc_id, passage in zip(ids[1:], injected):
        row = actual[doc_id]
        assert row["source_id"] == ids[0] and row["identity"] >= 0.9
        assert 70 <= row["start"] <= 74 and 0 <= 70 + len(passage) - row["end"] <= 4
        doc_span = words[doc_id][row["start"] : row["end"]]
        source_span = words[ids[0]][row["source_start"] : row["source_end"]]
        assert row["edits"] == naive_edit_distance(doc_span, source_span)

    for doc_id, row in collect_by_key(remove_passages(docs, passages_df)).items():
        start, end = (
            actual[doc_id][bound] if doc_id in actual else 0
            for bound in ("start", "end")
        )
        assert split_words(row["text"]) == words[doc_id][:start] + words[doc_id][end:]


def test_long_copy_yields_one_passage_and_swapped_halves_yield_two(spark):
    rng = random.Random(8)
    long_doc = generate_words(rng, 100_000, vocabulary=10**9)
    texts = [
        long_doc,
        apply_random_edits(rng, long_doc[:-5], 50) + long_doc[-5:],
        long_doc[500:900] + long_doc[:400],
    ]
    passages_df = find_repeated_passages(
        documents(spark, [(n, " ".join(t)) for n, t in enumerate(texts)])
    )
    spans = sorted(
        (row.doc_id, row.source_start, row.source_end) for row in passages_df.collect()
    )
    assert spans == [(1, 0, 100_000), (2, 0, 400), (2, 500, 900)]


def test_repeated_word_run_matches_source_run_of_sufficient_length(spark):
    rng = random.Random(15)
    texts = [
        generate_words(rng, 40) + ["la"] * count + generate_words(rng, 9)
        for count in (20, 45, 52, 50, 300)
    ]
    passages_df = find_repeated_passages(
        documents(spark, [(n, " ".join(t)) for n, t in enumerate(texts)])
    )
    assert {(row.doc_id, row.source_id) for row in passages_df.collect()} == {
        (3, 2),
        (4, 2),
    }


def test_finds_exact_copy_when_earlier_documents_contain_its_fragments(spark):
    rng = random.Random(16)
    passage = generate_words(rng, 60)
    texts = [passage[:40], passage[20:], passage, passage]
    rows = [
        (n, " ".join(generate_words(rng, 30 + n) + t + generate_words(rng, 30)))
        for n, t in enumerate(texts)
    ]
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert [tuple(row) for row in actual] == [(3, 2, 33, 93, 32, 92, 0, 1.0)]


def test_finds_edited_copy_when_earlier_documents_contain_its_fragments(spark):
    rng = random.Random(19)
    passage = generate_words(rng, 60)
    copy = [*passage[:30], "other", *passage[31:]]
    texts = [passage[:40], passage[20:], passage, passage[:45], passage[15:], copy]
    rows = [
        (n, " ".join(generate_words(rng, 30 + n) + t + generate_words(rng, 30)))
        for n, t in enumerate(texts)
    ]
    actual = find_repeated_passages(documents(spark, rows)).collect()
    assert [tuple(row)[:7] for row in actual] == [(5, 2, 35, 95, 32, 92, 1)]


def test_finds_copies_up_to_max_edit_distance(spark):
    rng = random.Random(18)
    edit_positions = [
        range(7, 50, 8),
        range(3, 47, 5),
        [3, 7, 11, 15, 19, 23, 27, 31, 35, 46],
    ]
    sources = [generate_words(rng, 50) for _ in edit_positions]
    copies = [
        [
            "other" if i in positions and i < 47 else word
            for i, word in enumerate(source)
        ]
        for source, positions in zip(sources, edit_positions)
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(sources + copies)]
    actual = sorted(
        tuple(row)[:7]
        for row in find_repeated_passages(documents(spark, rows)).collect()
    )
    assert actual == [
        (n + 3, n, 0, 50, 0, 50, edits) for n, edits in enumerate([5, 9, 10])
    ]


@pytest.mark.parametrize("bitmap_bits", [2**26, 64])
def test_passages_cover_every_word_of_exact_repeats(spark, monkeypatch, bitmap_bits):
    monkeypatch.setattr(exact_repeats, "_MAX_BITS", bitmap_bits)
    rng = random.Random(17)
    lines = [generate_words(rng, rng.randrange(9, 40)) for _ in range(6)] + [
        ["la"] * 21,
        ["a", "b"] * 14,
    ]
    texts = [
        [
            word
            for _ in range(rng.randrange(1, 12))
            for word in rng.choice([*lines, generate_words(rng, 1)])
        ]
        for _ in range(150)
    ]
    seen, repeated_positions = set(), set()
    for doc_id, words in enumerate(texts):
        windows = [tuple(words[x : x + 50]) for x in range(len(words) - 49)]
        starts = [x for x, window in enumerate(windows) if window in seen]
        repeated_positions |= {
            (doc_id, x + offset) for x in starts for offset in range(50)
        }
        seen.update(windows)

    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert repeated_positions <= {
        (row.doc_id, x) for row in passages for x in range(row.start, row.end)
    }
    for row in passages:
        doc_span = texts[row.doc_id][row.start : row.end]
        source_span = texts[row.source_id][row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(doc_span) >= 50
        assert (
            naive_edit_distance(doc_span, source_span) <= row.edits
            and row.identity >= 0.8
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_tables_without_passages(spark, rows):
    assert find_repeated_passages(documents(spark, rows)).count() == 0
