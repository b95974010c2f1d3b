import random
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from curbline.llm import token_store
from curbline.llm.token_counts import count_tokens, join_fields
from curbline.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.samples import (
    documents,
    collect_by_key,
    generate_words,
    table,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "a",
    "The",
    "é",
    "à",
    "7",
    "'s",
    "'",
    ".",
    ",!",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "漢", "🙂"]
REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path())
ENCODER = Encoder(get_tokenizer_path())


def encode(text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_full_text_ids_and_offsets(texts):
    batches = [pa.record_batch({"text": texts})]
    ((_, ids, offsets),), ((_, spans, _),) = ENCODER.ids(batches), ENCODER.spans(
        batches
    )
    for n, text in enumerate(texts):
        token_slice = slice(offsets[n], offsets[n + 1])
        char_offset = sum(map(len, texts[:n]))
        assert ids[token_slice].tolist() == encode(text).ids
        assert (
            list(map(tuple, (spans[:, token_slice] - char_offset).T.tolist()))
            == encode(text).offsets
        )


def test_token_store_round_trips_in_doc_id_order(spark, tmp_path):
    rng = random.Random(12)
    rows = with_edge_case_rows(
        [" ".join(generate_words(rng, count)) for count in [*range(5, 65), 200_000]]
    )
    path = str(tmp_path / "tokens")
    token_store.write_tokens(
        documents(spark, rows), path, get_tokenizer_path(), 2, file_docs=5
    )
    stored_df = token_store.read_tokens(spark, path)
    actual = sorted(stored_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]
    expected = [(str(n), [*encode(text).ids, 2]) for n, text in rows]
    assert actual[0].start == 0 and sorted(
        (str(row.doc_id), row.ids) for row in actual
    ) == sorted(expected)

    doc_ids_in_file_order = [
        n
        for file in sorted(tmp_path.glob("tokens/*.orc"))
        for (n,) in spark.read.orc(str(file)).select("doc_id").collect()
    ]
    assert doc_ids_in_file_order == [row.doc_id for row in actual]
    checksums = {
        row.start: row.ids_crc32
        for row in token_store.compute_checksums(stored_df).collect()
    }
    assert checksums == {
        row.start: zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in actual
    }
    with pytest.raises(AnalysisException):
        token_store.write_tokens(documents(spark, rows), path, get_tokenizer_path(), 2)


def test_bloom_filters_skip_row_groups_without_matching_doc_id(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs_df = spark.range(0, 40_000, 2).select(
        col("id").alias("doc_id"), lit("a b").alias("text")
    )
    token_store.write_tokens(docs_df, path, get_tokenizer_path(), 2)

    def count_scanned_rows(doc_id: int) -> int:
        matches_df = token_store.find_documents(spark, path, [doc_id])
        assert len(matches_df.collect()) == (doc_id % 2 == 0)
        scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(10_500) <= 1000 and count_scanned_rows(10_501) == 0


def test_empty_token_store_has_no_checksums(spark, tmp_path):
    token_store.write_tokens(
        documents(spark, []), str(tmp_path / "none"), get_tokenizer_path(), 2
    )
    assert (
        token_store.compute_checksums(
            token_store.read_tokens(spark, str(tmp_path / "none"))
        ).count()
        == 0
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_line_token_counts_sum_to_document_total(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = with_edge_case_rows(
        ["Héllo wörld\n\n\nsecond 🙂 line\n", "\n\nx", "word. " * 100_000]
    )
    actual = count_tokens(documents(spark, rows), get_tokenizer_path(name)).collect()
    assert sorted(
        (str(row.doc_id), row.n_chars, row.n_tokens, len(row.sections))
        for row in actual
    ) == sorted(
        (
            str(n),
            len(text or ""),
            len(encode(text, tokenizer)),
            len((text or "").splitlines()),
        )
        for n, text in rows
    )
    assert all(
        sum(line.n_tokens for line in row.sections) == row.n_tokens for row in actual
    )


@pytest.mark.parametrize(
    "rule, counts", [("first", [2, 1]), ("middle", [1, 2]), ("last", [1, 2])]
)
def test_token_spanning_two_fields_is_assigned_by_rule(spark, rule, counts):
    assert encode("Hello world again").tokens == ["Hello", "Ġworld", "Ġagain"]
    docs_df = table(
        spark,
        [(1, "Hello w", "orld again"), (2, None, None)],
        doc_id=pa.int64(),
        a=pa.string(),
        b=pa.string(),
    )
    actual = collect_by_key(
        count_tokens(
            join_fields(docs_df, ["a", "b"], ""), get_tokenizer_path(), "sections", rule
        )
    )
    assert [
        (s["name"], s["n_tokens"], s["n_crossing"]) for s in actual[1]["sections"]
    ] == list(zip("ab", counts, [1, 1]))
    assert [s["n_tokens"] for s in actual[2]["sections"]] == [0, 0]


def test_handles_null_overlapping_and_out_of_range_sections(spark):
    section_type = pa.struct(
        {"name": pa.string(), "start": pa.int32(), "end": pa.int32()}
    )
    sections = [
        ("all", None, None),
        ("wild", -5, 99),
        ("reversed", 9, 2),
        ("inner", 1, 2),
        None,
    ]
    rows = [(1, "Hello world", sections), (2, "Hello", None)]
    docs_df = table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), parts=pa.list_(section_type)
    )
    actual = collect_by_key(count_tokens(docs_df, get_tokenizer_path(), "parts"))
    assert [(s["n_tokens"], s["n_crossing"]) for s in actual[1]["sections"]] == [
        (2, 0),
        (2, 0),
        (0, 0),
        (0, 1),
        (2, 0),
    ]
    assert (
        actual[2]["sections"] == []
        and count_tokens(documents(spark, []), get_tokenizer_path()).count() == 0
    )
