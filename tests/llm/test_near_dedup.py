import random
from itertools import combinations

import pytest

from curbline.llm import frames, near_dedup
from curbline.llm.near_dedup import find_near_duplicates, required_tree_count
from tests.llm.samples import (
    get_documents_by_id,
    compute_reference_components,
    documents,
    apply_random_edits,
    collect_by_key,
    generate_words,
    split_words,
    with_edge_case_rows,
)


def get_shingles(text: str) -> set:
    words = split_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def assert_matches_brute_force(spark, rows, **settings):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in get_documents_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    component_ids = compute_reference_components(shingles, edges)
    actual = collect_by_key(find_near_duplicates(documents(spark, rows), **settings))
    assert {n: tuple(row.values()) for n, row in actual.items()} == {
        n: (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in shingles
    }
    return component_ids


def test_matches_brute_force_on_duplicates_edit_chains_and_edge_cases(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(40):
        words = generate_words(rng, rng.choice([8, 60, 300]))
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            words = apply_random_edits(rng, words, rng.randrange(1 + len(words) // 25))
    long_doc = generate_words(rng, 200_000)
    texts += [
        " ".join(long_doc),
        "\n".join(apply_random_edits(rng, long_doc, 500)).upper(),
        "ONE",
        "one two",
        "Ä",
        "ä",
    ]
    component_ids = assert_matches_brute_force(spark, with_edge_case_rows(texts))
    assert (
        20
        < sum(n != component_id for n, component_id in component_ids.items())
        < len(component_ids) - 40
    )


def test_links_pair_at_jaccard_threshold_but_not_below(spark):
    words = generate_words(random.Random(2), 208)
    texts = [words[:104], words[:79], words[104:], words[104:182]]
    component_ids = assert_matches_brute_force(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    assert component_ids == {0: 0, 1: 0, 2: 2, 3: 3}


def test_preserves_links_in_groups_far_exceeding_node_size(spark):
    rng = random.Random(3)
    original = generate_words(rng, 120)
    passage = generate_words(rng, 40)
    near_duplicates = [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(90)
    ]
    overlapping = [passage + generate_words(rng, 40) for _ in range(60)]
    texts = [
        *near_duplicates,
        *overlapping,
        *(apply_random_edits(rng, words, 1) for words in overlapping[:10]),
        *[original] * 50,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)], node_docs=8
    )


def test_avoids_all_pairs_comparison_of_templated_documents(spark, monkeypatch):
    rng, shuffled_row_counts = random.Random(26), []
    template = generate_words(rng, 154)
    bodies = [generate_words(rng, 50, vocabulary=10**9) for _ in range(2000)]
    bodies += [words[:25] + generate_words(rng, 25) for words in bodies[:40]]

    def grouped_by_spy(df, key, *order):
        shuffled_row_counts.extend([df.count()] if "text" in df.columns else [])
        return frames.grouped_by(df, key, *order)

    monkeypatch.setattr(near_dedup, "grouped_by", grouped_by_spy)
    docs = documents(
        spark, [(n, " ".join(template + words)) for n, words in enumerate(bodies)]
    )
    duplicates = collect_by_key(
        find_near_duplicates(docs, node_docs=64).filter("NOT kept")
    )
    assert {n: row["component_id"] for n, row in duplicates.items()} == {
        2000 + n: n for n in range(40)
    }
    assert sum(shuffled_row_counts) <= 2.1 * len(bodies)


def test_preserves_links_among_variable_length_documents_near_threshold(spark):
    rng = random.Random(27)
    template = generate_words(rng, 64)
    snippets = [generate_words(rng, rng.randint(2, 14)) for _ in range(60)]
    texts = [
        template + sum(rng.sample(snippets, rng.randint(2, 4)), []) for _ in range(250)
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    assert (
        50
        < len(set(assert_matches_brute_force(spark, rows, node_docs=8).values()))
        < 230
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        required_tree_count(1.0, 0.01)
        == 1
        < required_tree_count(0.75, 0.01)
        < required_tree_count(0.75, 0.001)
    )
    assert required_tree_count(0.75, 0.01) < required_tree_count(0.4, 0.01)
