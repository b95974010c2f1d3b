"""Test the columns that queries derive from operator output, using a synthetic corpus."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from curbline.llm import queries
from curbline.llm.tokenizing import get_tokenizer_path

LINE = "".join(f"w{number} " for number in range(10, 40))
TEXTS = [f"{LINE}\nHéllo 🙂\n\n\nwörld", f"[{LINE}]", "A rare old bird", None]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = {"item_id": [9, 10, 11], "text": ["W10, w11", "w11 w12", "a rare bird"]}
    pq.write_table(pa.table(items), corpus_dir / "benchmark.parquet")
    pq.write_table(
        pa.table({"doc_id": range(4), "text": TEXTS}), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)


def test_benchmark_overlap(spark, folder):
    assert sorted(queries.benchmark_overlap(spark, folder).collect()) == [
        (0, 33, 3, 2, sha256_hex("10,9"), True, 0),
        (1, 30, 3, 2, sha256_hex("10,9"), True, 0),
        (2, 4, 0, 0, sha256_hex(""), False, 1),
        (3, 0, 0, 0, sha256_hex(""), False, 0),
    ]


def test_repeated_bytes(spark, folder):
    assert sorted(queries.repeated_bytes(spark, folder).collect()) == [
        (0, len(TEXTS[0].encode()), 0, 0, sha256_hex(TEXTS[0])),
        (1, 122, 120, 1, sha256_hex("[]")),
        (2, 15, 0, 0, sha256_hex(TEXTS[2])),
        (3, 0, 0, 0, sha256_hex("")),
    ]


def test_assigns_each_token_to_line_containing_its_midpoint(spark, folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for row in queries.line_token_counts(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        spans = tokenizer.encode(text, add_special_tokens=False).offsets
        line_indices = [text.count("\n", 0, (start + end) // 2) for start, end in spans]
        expected = [*map(line_indices.count, range(len(text.splitlines())))]
        assert [section.n_tokens for section in row.sections] == expected
