"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÄÖ straße 漢字 🙂",
    "a" * 3000,
    "na " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score kept copies size start end term position node component key task block words spans"
    " count target window sections ids _salt _copies n_words first"
).split()


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 50_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [generate_words(rng, 1), [], [words[index], *generate_words(rng, 1)]]
        )
    return words


def table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    columns = list(zip(*rows)) or [[]] * len(types)
    df = spark.createDataFrame(pa.table(columns, schema=pa.schema(types))).repartition(
        3
    )
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in types}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign IDs to ``texts`` and add edge cases.

    These are ``EDGE_CASE_TEXTS``, a duplicate row, a duplicate ID and a row with a null ID.
    """
    rows = [(3 * i - 5, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    return [*rows, rows[0], (rows[1][0], None), (None, texts[0])]


def get_documents_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the maximum text for each non-null document ID, sorted by ID."""
    texts_by_id: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts_by_id[doc_id] = max(texts_by_id.get(doc_id, ""), text or "")
    return dict(sorted(texts_by_id.items()))


def split_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def compute_reference_components(node_ids, edges) -> dict:
    """Map each node to the smallest ID in its connected component."""
    labels = {node: node for node in node_ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
