"""Test encoding and decoding against SentencePiece, and batched BPE merges against sequential ones."""

import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit
from sentencepiece import SentencePieceProcessor

from curbline.llm import merge_rounds, piece_model, queries
from curbline.llm.arrays import to_list_array, counts_to_offsets
from curbline.llm.merge_rounds import MergeTable, merge_long_words, merge_words
from curbline.llm.piece_model import (
    BYTE,
    DEFAULT_MODEL,
    SPACE_MARK,
    USER_DEFINED,
    PieceModel,
)
from curbline.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from curbline.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import (
    documents,
    collect_by_key,
    generate_words,
    table,
    with_edge_case_rows,
)

MODEL_FILE = get_tokenizer_path(DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
TEXT_FRAGMENTS = [
    *" \n\t\r\0-=.aetä漢🙂\ufffd",
    SPACE_MARK,
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    return PieceEncoder(PieceModel.read(MODEL_FILE))


def naive_bpe_merge(word: str, ranks: dict[str, int]) -> list[str]:
    parts = list(word)
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("merge", [merge_words, merge_long_words])
def test_merge_rounds_match_naive_bpe_for_arbitrary_ranks(merge, monkeypatch):
    monkeypatch.setattr(merge_rounds, "PART_SYMBOLS", 7)
    rng = random.Random(1)
    candidates = [
        "".join(letters) for n in range(2, 6) for letters in product("ab", repeat=n)
    ]
    for _ in range(150):
        pieces = ["a", "b", *rng.sample(candidates, 35)]
        ranks = {piece: rng.randrange(rng.choice([2, 30])) for piece in pieces}
        merges = {
            (pieces.index(a), pieces.index(b)): pieces.index(a + b)
            for a, b in product(pieces, repeat=2)
            if a + b in ranks
        }
        words = [
            "".join(
                rng.choice(pieces) * rng.choice([1, 1, 6])
                for _ in range(rng.randint(1, 5))
            )
            for _ in range(15)
        ]
        symbols = np.array([*map(pieces.index, "".join(words))], np.int32)
        offsets = counts_to_offsets([*map(len, words)])
        merged = merge(MergeTable(merges, [*ranks.values()]), symbols, offsets)
        expected = [part for word in words for part in naive_bpe_merge(word, ranks)]
        assert [pieces[piece_id] for piece_id in merged[merged >= 0]] == expected


repeated_fragments = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 1, 2, 3, 15, 17, 33]),
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(repeated_fragments | st.text(max_size=4), max_size=12).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_sentencepiece(encoder, texts):
    assert to_list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


@pytest.mark.parametrize("unit", [" ", "a", "-", "ab", "theresting"])
def test_encodes_very_long_word(encoder, unit):
    text = "x" + unit * (40_000 // len(unit)) + "x"
    assert encoder.encode(pa.array([text]))[0].tolist() == REFERENCE_TOKENIZER.encode(
        text
    )


def test_decoding_random_ids_matches_sentencepiece():
    rng = random.Random(2)
    space_id = REFERENCE_TOKENIZER.piece_to_id(SPACE_MARK)
    byte_ids = [
        REFERENCE_TOKENIZER.piece_to_id(f"<0x{byte:02X}>") for byte in "ä ".encode()
    ]

    def random_id() -> int:
        return rng.choice(
            [0, 1, 2, space_id, *byte_ids, rng.randrange(259), rng.randrange(32_000)]
        )

    rows = [[random_id() for _ in range(rng.randrange(7))] for _ in range(5000)]
    decoded = PieceDecoder(PieceModel.read(MODEL_FILE)).decode(
        pa.array(rows, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in rows]


def encode_protobuf_field(number: int, value: int | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(number << 3) + encode_varint(value)


def build_model_proto(
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
    byte_fallback: bool,
    user_pieces: list[str],
) -> bytes:
    """Serialize the default model with the given settings, adding ``user_pieces`` as user-defined pieces."""
    base_fields = [
        encode_protobuf_field(number, value)
        for number, value in piece_model._fields(Path(MODEL_FILE).read_bytes())
        if byte_fallback
        or not (number == 1 and value.endswith(encode_protobuf_field(3, BYTE)))
    ]
    user_fields = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + encode_protobuf_field(3, USER_DEFINED),
        )
        for piece in user_pieces
    ]
    trainer_spec = encode_protobuf_field(35, byte_fallback)
    normalizer_spec = encode_protobuf_field(
        3, add_dummy_prefix
    ) + encode_protobuf_field(4, remove_extra_whitespaces)
    return b"".join(
        [
            *base_fields,
            *user_fields,
            encode_protobuf_field(2, trainer_spec),
            encode_protobuf_field(3, normalizer_spec),
        ]
    )


@pytest.mark.parametrize("options", [*product([False, True], repeat=3)], ids=str)
def test_custom_settings_and_user_defined_pieces_match_sentencepiece(tmp_path, options):
    user_pieces = [
        "<turn>",
        "<turn>\n",
        "n><",
        "\n\n",
        "eä",
        "🙂🙂",
        f"{SPACE_MARK}<tool>",
    ]
    path = tmp_path / "other.model"
    path.write_bytes(build_model_proto(*options, user_pieces))
    reference = SentencePieceProcessor(model_file=str(path))
    model = PieceModel.read(str(path))
    rng = random.Random(7)
    fragments = [
        *TEXT_FRAGMENTS,
        *user_pieces,
        " ",
        "  ",
        "<tool>",
        "<tu",
        "rn>",
        "\U0001d11e",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4000)]
    encoded = to_list_array(*PieceEncoder(model).encode(pa.array(texts))).to_pylist()
    assert encoded == reference.encode(texts)

    edge_case_ids = [
        0,
        1,
        reference.piece_to_id(SPACE_MARK),
        reference.piece_to_id(SPACE_MARK * 2),
    ]
    rows = [[*rng.choices(edge_case_ids, k=rng.randrange(4)), *ids] for ids in encoded]
    decoded = PieceDecoder(model).decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in rows]


def test_round_trip_of_edge_case_rows_matches_sentencepiece(spark):
    long_text = " ".join(generate_words(random.Random(3), 400_000))
    rows = with_edge_case_rows(
        ["  two  spaces ", f"a{SPACE_MARK}mark", "</s>", long_text]
    )
    actual = decode_pieces(
        encode_pieces(documents(spark, rows), MODEL_FILE), MODEL_FILE
    ).toArrow()
    encoded = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in rows
    ]
    expected = [
        {"doc_id": n, "ids": ids, "text": REFERENCE_TOKENIZER.decode(ids)}
        for n, ids in encoded
    ]
    assert sorted(actual.to_pylist(), key=str) == sorted(expected, key=str)


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(X'61FF') AS text")
    )
    assert encode_pieces(docs, MODEL_FILE).first().ids == REFERENCE_TOKENIZER.encode(
        "a\ufffd"
    )


def test_invalid_id_lists_decode_to_null(spark):
    rows = enumerate(
        [
            None,
            [],
            [5, None],
            [-1],
            [32_000],
            [2**40],
            REFERENCE_TOKENIZER.encode("fine"),
        ]
    )
    encoded_df = table(spark, list(rows), doc_id=pa.int64(), ids=pa.list_(pa.int64()))
    actual = collect_by_key(
        decode_pieces(encoded_df.withColumn("text", lit(0)), MODEL_FILE)
    )
    assert [actual[n]["text"] for n in range(7)] == [
        None,
        "",
        None,
        None,
        None,
        None,
        "fine",
    ]


def test_round_trip_handles_empty_input_without_shuffle(spark):
    docs = spark.range(0).selectExpr("id AS doc_id", "'' AS text")
    decoded_df = decode_pieces(encode_pieces(docs, MODEL_FILE), MODEL_FILE)
    assert decoded_df.count() == 0
    assert "Exchange" not in decoded_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "plain.model").write_bytes(b"")
    with pytest.raises(ValueError, match="is not a BPE model"):
        PieceModel.read(str(tmp_path / "plain.model"))


def test_round_trip_query_hashes_match_sentencepiece(spark, data_root):
    data_dir = data_root / "sf0.001"
    actual = collect_by_key(queries.piece_round_trip(spark, str(data_dir)))
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    assert len(actual) == len(rows)
    for row in rows:
        ids = REFERENCE_TOKENIZER.encode(row["text"] or "")
        assert actual[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(
                REFERENCE_TOKENIZER.decode(ids).encode()
            ).hexdigest(),
        }
