import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm.suffix_dedup import (
    common_prefix_lengths,
    remove_repeats,
    two_stage_sort,
)
from tests.llm.samples import (
    get_documents_by_id,
    documents,
    apply_random_edits,
    collect_by_key,
    generate_words,
    with_edge_case_rows,
)


def brute_force_dedup(texts: dict[int, str], length: int) -> dict:
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        num_spans = sum(flag for flag, _ in groupby(duplicate_mask))
        expected[doc_id] = (
            len(data),
            num_spans,
            bytes(byte for byte, flag in zip(data, duplicate_mask) if not flag),
        )
    return expected


def assert_matches_brute_force(spark, rows, length=100, **options):
    actual = collect_by_key(remove_repeats(documents(spark, rows), length, **options))
    summary = {
        n: (row["n_bytes"], len(row["spans"]), row["kept"]) for n, row in actual.items()
    }
    assert summary == brute_force_dedup(get_documents_by_id(rows), length)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=80),
    st.integers(1, 9),
    st.data(),
)
def test_two_stage_sort_matches_builtin_sort(byte_values, depth, data):
    text = bytes(byte_values) + b"\x00\xff" + bytes(depth)
    starts = sorted(
        data.draw(st.sets(st.integers(0, len(byte_values) - 1), min_size=1))
    )
    array = np.frombuffer(text, np.uint8)
    order = two_stage_sort(array, np.array(starts), depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == starts and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert common_prefix_lengths(array, order, depth).tolist() == expected_lcp


@pytest.mark.parametrize("max_key_pieces", [8192, 3])
def test_deduplicates_copies_shared_passages_periodic_text_and_edge_cases(
    spark, max_key_pieces
):
    rng = random.Random(4)
    passage = " ".join(generate_words(rng, 30))
    original = generate_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original, n)) for n in (0, 0, 1, 3, 10)]
    texts += [
        f"{' '.join(generate_words(rng, 20))} {passage[n:]} ü {passage[: 90 + n]}"
        for n in range(20)
    ]
    texts += [
        "ü" * 120,
        "xü" * 99,
        "\x00" * 150,
        passage[:99],
        passage[:100],
        passage[:101],
        passage * 3,
    ]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts), max_key_pieces=max_key_pieces
    )


def test_deduplicates_short_strings_over_binary_alphabet(spark):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, length=12)


def test_deduplicates_across_chunk_boundary(spark):
    long_text = " ".join(generate_words(random.Random(6), 170_000))
    assert_matches_brute_force(
        spark,
        [
            (1, long_text),
            (2, long_text[2**20 - 500 : 2**20 + 500]),
            (0, long_text[-300:]),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows)
