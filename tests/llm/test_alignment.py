"""Test token alignment and the pair index against both tokenizer libraries and reference counts."""

import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curbline.llm import queries
from curbline.llm.alignment import align_tokens, map_vocabulary, score_alignments
from curbline.llm.pair_index import PairIndex
from curbline.llm.piece_model import DEFAULT_MODEL, SPACE_MARK
from curbline.llm.tokenizing import get_tokenizer_path
from curbline.operators import joins
from tests.llm.samples import (
    documents,
    collect_by_key,
    generate_words,
    table,
    with_edge_case_rows,
)

TOKENIZER_FILES = get_tokenizer_path(), get_tokenizer_path(DEFAULT_MODEL)
TOKEN_IDS_TYPE = pa.list_(pa.int32())


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


def piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x..>", piece):
        return bytes.fromhex(piece[3:5])
    return piece.replace(SPACE_MARK, " ").encode()


def compute_reference_alignment(text: str | None) -> dict:
    """Compute a text's alignment by mapping each byte to its token in both tokenizations."""
    tokenizer_a, tokenizer_b = libraries()
    ids_a, ids_b, sizes_a, sizes_b = [], [], [], []
    pieces = [*map(piece_bytes, tokenizer_b.encode(text or "", out_type=str))]
    if text and b"".join(pieces) == f" {text}".encode():
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        ids_a, sizes_a = encoding.ids, [*map(len, encoding.tokens)]
        ids_b, sizes_b = tokenizer_b.encode(text), [*map(len, pieces)]
    byte_to_token = (
        [n for n, size in enumerate(s) for _ in range(size)] for s in (sizes_a, sizes_b)
    )
    links = sorted(set(zip(*byte_to_token)))
    shared_boundaries = set(accumulate(sizes_a)) & set(accumulate(sizes_b))

    def format_groups(ids: list[int], sizes: list[int]) -> list[str]:
        group_indices = accumulate(
            (end in shared_boundaries for end in accumulate(sizes)), initial=0
        )
        groups = groupby(zip(group_indices, ids), key=lambda token: token[0])
        return [",".join(str(token_id) for _, token_id in group) for _, group in groups]

    return {
        "n_a": len(ids_a),
        "n_b": len(ids_b),
        "n_groups": len(shared_boundaries),
        "groups": ";".join(
            map(
                "|".join,
                zip(format_groups(ids_a, sizes_a), format_groups(ids_b, sizes_b)),
            )
        ),
        "link_a": [ids_a[i] for i, _ in links],
        "link_b": [ids_b[j] for _, j in links],
    }


def replace_links_with_scores(rows: list[dict]) -> list[dict]:
    """Replace each row's link columns with its reference scores."""
    links = [[*zip(row["link_a"] or [], row["link_b"] or [])] for row in rows]
    link_counts = Counter(pair for pairs in links for pair in pairs)
    doc_counts = Counter(pair for pairs in links for pair in set(pairs))
    max_count_by_b = {b: count for (_, b), count in reversed(link_counts.most_common())}
    return [
        {name: value for name, value in row.items() if not name.startswith("link_")}
        | {
            "n_links": len(pairs),
            "n_best": sum(link_counts[a, b] == max_count_by_b[b] for a, b in pairs),
            "count_sum": sum(map(link_counts.get, pairs)),
            "n_private": sum(doc_counts[pair] == 1 for pair in pairs),
        }
        for row, pairs in zip(rows, links)
    ]


def compute_expected_output(docs: list[dict]) -> dict:
    """Compute the expected query output for ``docs``, keyed by document ID."""
    rows = replace_links_with_scores(
        [
            {"doc_id": doc["doc_id"], **compute_reference_alignment(doc["text"])}
            for doc in docs
        ]
    )
    for row in rows:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and sha256(groups.encode()).hexdigest()
    return {row["doc_id"]: row for row in rows}


def to_multiset(rows: list[dict]) -> Counter:
    return Counter(str(sorted(row.items())) for row in rows)


@pytest.fixture(scope="module")
def linked() -> list[dict]:
    """Generate links with a hot pair, high multiplicities, ties, duplicate rows and nulls."""
    rng, rows = random.Random(4), []
    for doc_id in range(400):
        pairs = [
            (rng.randrange(6), rng.randrange(300)) for _ in range(rng.randrange(12))
        ]
        pairs += [(50_000, 7)] * rng.choice([0, 1, 2, 3, 255, 256, 1000])
        rows.append((doc_id, [a for a, _ in pairs], [b for _, b in pairs]))
    rows += [rows[0], (None, [1, 2], [999, 999]), (400, None, None), (401, [], [])]
    return [dict(zip(("doc_id", "link_a", "link_b"), row)) for row in rows]


def build_pair_index(spark, rows: list[dict], **options) -> PairIndex:
    values = [tuple(row.values()) for row in rows]
    df = table(
        spark, values, doc_id=pa.int64(), link_a=TOKEN_IDS_TYPE, link_b=TOKEN_IDS_TYPE
    ).select(*rows[0])
    return PairIndex.build(df, iter, "doc_id long", **options)


def test_groups_and_links_match_byte_level_reference(spark):
    long_text = " ".join(generate_words(random.Random(5), 170_000))
    texts = [
        "Unbelievable  café\n",
        f"a{SPACE_MARK}mark",
        "<|endoftext|><s>",
        "🙂漢\0",
        " ",
        long_text,
    ]
    rows = with_edge_case_rows(texts)
    actual = (
        align_tokens(documents(spark, rows), *TOKENIZER_FILES).toArrow().to_pylist()
    )
    expected = [
        {"doc_id": doc_id, **compute_reference_alignment(text)} for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)
    scores = (
        score_alignments(documents(spark, rows), *TOKENIZER_FILES).toArrow().to_pylist()
    )
    assert to_multiset(scores) == to_multiset(replace_links_with_scores(expected))
    assert (
        compute_reference_alignment(texts[1])["n_a"]
        == 0
        < compute_reference_alignment(texts[2])["n_groups"] - 3
    )


@pytest.mark.parametrize(("block_slots", "broadcast"), [(2048, 10**6), (13, 0)])
def test_scores_match_reference_counts(
    spark, linked, block_slots, broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", broadcast)
    scores = build_pair_index(spark, linked, block_slots=block_slots).scores()
    assert to_multiset(scores.toArrow().to_pylist()) == to_multiset(
        replace_links_with_scores(linked)
    )


def test_bitmaps_count_documents_and_links(spark, linked):
    index = build_pair_index(spark, linked, block_slots=64)
    links = [[*zip(row["link_a"] or [], row["link_b"] or [])] for row in linked]
    link_counts = Counter(pair for pairs in links for pair in pairs)
    doc_counts = Counter(pair for pairs in links for pair in set(pairs))
    actual = {
        (r.a_id, r.b_id): (r.n_documents, r.n_links)
        for r in index.pair_counts().collect()
    }
    assert actual == {
        pair: (doc_counts[pair], link_counts[pair]) for pair in link_counts
    }
    num_blocks = index.documents.select("block").distinct().count()
    assert index.postings.filter("a_id = 50000").count() == num_blocks < 12


@pytest.mark.parametrize("block_slots", [2048, 13])
def test_merged_bitmaps_count_and_return_each_document_once(spark, linked, block_slots):
    index = build_pair_index(spark, linked, block_slots=block_slots)
    for id_column, link_column in (("a_id", "link_a"), ("b_id", "link_b")):
        doc_counts = Counter(
            token_id for row in linked for token_id in set(row[link_column] or [])
        )
        assert dict(index.token_documents(id_column).collect()) == doc_counts

    pairs = [
        *((a, b) for a in range(6) for b in range(20, 60)),
        (1, 999),
        (1, 999),
        (None, 7),
    ]
    query_pairs = table(spark, pairs, a_id=pa.int32(), b_id=pa.int32())
    expected = [
        row
        for row in linked
        if {*zip(row["link_a"] or [], row["link_b"] or [])} & {*pairs}
    ]
    actual = [row.doc_id for row in index.documents_with(query_pairs).collect()]
    assert Counter(actual) == Counter(row["doc_id"] for row in expected)
    assert index.documents_with(query_pairs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "texts", [[], ["Unbelievable café", "believable cafés", "able café able"]]
)
def test_map_vocabulary_computes_link_and_document_shares(spark, texts):
    rows = with_edge_case_rows(texts) if texts else []
    links = [
        [*zip(row["link_a"], row["link_b"])]
        for row in (compute_reference_alignment(text) for _, text in rows)
    ]
    link_counts = Counter(pair for pairs in links for pair in pairs)
    expected = {
        (a, b): (
            count / sum(n for (_, other), n in link_counts.items() if other == b),
            sum((a, b) in pairs for pairs in links)
            / sum(b in {other for _, other in pairs} for pairs in links),
        )
        for (a, b), count in link_counts.items()
    }
    actual = map_vocabulary(documents(spark, rows), *TOKENIZER_FILES).collect()
    assert {
        (row.a_id, row.b_id): (row.link_share, row.document_share) for row in actual
    } == expected


def test_rejects_links_with_null_ids(spark):
    with pytest.raises(PySparkException, match="every link needs two ids"):
        build_pair_index(spark, [{"doc_id": 1, "link_a": [1, None], "link_b": [1, 2]}])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_scores_are_zero_without_links(spark, rows):
    scores = score_alignments(documents(spark, rows), *TOKENIZER_FILES)
    assert [row.count_sum for row in scores.collect()] == [0] * len(rows)


def test_alignment_query_matches_reference_on_corpus(spark, data_root):
    folder = data_root / "sf0.001"
    docs = pq.read_table(folder / "documents.parquet").to_pylist()
    assert collect_by_key(
        queries.tokenizer_alignment(spark, str(folder))
    ) == compute_expected_output(docs)
