import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from curbline.llm.decontamination import (
    build_index,
    detect_contamination,
    extract_item_phrases,
    search_phrases,
)
from curbline.sources.scratch import materialize
from tests.llm.samples import (
    get_documents_by_id,
    documents,
    collect_by_key,
    generate_words,
    table,
    with_edge_case_rows,
)


def split_normalized_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def assert_matches_brute_force(spark, rows, items):
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for n in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[n : n + 10]), set()).add(item_id)
    expected = {}
    for doc_id, words in (
        (doc_id, split_normalized_words(text))
        for doc_id, text in get_documents_by_id(rows).items()
    ):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for n in range(len(words) - length + 1):
                if (ngram := tuple(words[n : n + length])) in item_ids_by_ngram:
                    hit_positions.update(range(n, n + length))
                    item_ids |= item_ids_by_ngram[ngram]
        expected[doc_id] = (
            doc_id,
            len(words),
            len(hit_positions),
            sorted(item_ids - {None}),
            bool(hit_positions),
        )
    actual = collect_by_key(
        detect_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    )
    assert {n: tuple(row.values()) for n, row in actual.items()} == expected


def test_matches_brute_force_on_ngrams_short_items_and_edge_cases(spark):
    rng = random.Random(9)
    long_items = [generate_words(rng, 25, vocabulary=30) for _ in range(8)]
    items = [(n, " ".join(words)) for n, words in enumerate(long_items)]
    items += [
        (20, "One!"),
        (21, "na, na"),
        (22, "Straße 漢字"),
        (23, "äö"),
        (24, None),
        (25, "?!"),
    ]
    items += [
        items[0],
        (0, "w1 w2 w3"),
        (None, "w4 w4"),
        (100, items[1][1]),
        (26, "never seen"),
    ]
    texts = []
    for n, words in enumerate(long_items * 6):
        excerpt = rng.choice([" ", "_", ", "]).join(words[n % 7 :][: 7 + n % 9])
        texts.append(" ".join([*generate_words(rng, 30, 30), excerpt.upper()]))
    texts += [" ".join(generate_words(rng, 100_000, 30) + long_items[2] * 2)]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), items)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_proximity_matches_report_term_displacement(spark):
    texts = [
        "the rare bird sings",
        "the rare old bird sings",
        "the rare very old bird sings",
        "the bird sings",
    ]
    index_df = materialize(build_index(documents(spark, list(enumerate(texts)))))
    phrases_df = extract_item_phrases(
        make_benchmark_df(spark, [(1, "the rare bird sings")]), 10
    )
    matches_by_slop = {
        slop: collect_by_key(search_phrases(index_df, phrases_df, slop))
        for slop in (0, 1)
    }
    assert {n: row["displacement"] for n, row in matches_by_slop[0].items()} == {0: 0}
    assert {n: row["displacement"] for n, row in matches_by_slop[1].items()} == {
        0: 0,
        1: 1,
    }


def test_proximity_matches_use_each_word_once(spark):
    rng, slop = random.Random(25), 2
    texts = [["w0"], *(generate_words(rng, 9, vocabulary=4) for _ in range(40))]
    items = [["w0", "w0"], *(generate_words(rng, 4, vocabulary=3) for _ in range(12))]
    term_counts, expected = Counter(word for words in texts for word in words), []
    for (item_id, item), (doc_id, words) in product(enumerate(items), enumerate(texts)):
        rarest_offset, best_by_start = (
            min(range(len(item)), key=lambda offset: term_counts[item[offset]]),
            {},
        )
        for positions in product(
            *([n for n, w in enumerate(words) if w == term] for term in item)
        ):
            start = positions[rarest_offset] - rarest_offset
            displacement = max(
                abs(position - start - offset)
                for offset, position in enumerate(positions)
            )
            if len(set(positions)) == len(item) and displacement <= best_by_start.get(
                start, slop
            ):
                best_by_start[start] = displacement
        expected += [(item_id, doc_id, *match) for match in best_by_start.items()]

    docs, benchmark = (
        [(n, " ".join(w)) for n, w in enumerate(rows)] for rows in (texts, items)
    )
    docs = documents(spark, docs)
    benchmark = make_benchmark_df(spark, benchmark)
    phrases_df = extract_item_phrases(benchmark, 10)
    matches_df = search_phrases(materialize(build_index(docs)), phrases_df, slop).join(
        phrases_df, "phrase"
    )
    assert sorted(
        matches_df["item_id", "doc_id", "start", "displacement"].collect()
    ) == sorted(expected)
    report = detect_contamination(docs, benchmark, near=slop).collect()
    assert {row.doc_id for row in report if row.n_near} == {
        m[1] for m in expected if m[3]
    }
    assert {row.doc_id for row in report if row.n_hit} == {
        m[1] for m in expected if not m[3]
    }
