"""Token counts per document and per field or section.

Tokens can cross section boundaries, so encoding sections separately would not match the tokens
seen in training. Instead, each document is encoded once in full, and the character spans of its
tokens are matched to its sections with an interval join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from curbline.llm.arrays import (
    Batches,
    flat_bytes,
    flatten_lists,
    to_list_array,
    counts_to_offsets,
    task,
)
from curbline.llm.frames import text_or_empty, sanitize_text
from curbline.llm.tokenizing import Encoder

# Each rule picks an anchor character; a token is attributed to the section containing its anchor.
ATTRIBUTION_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends) // 2,
    "last": lambda starts, ends: ends - 1,
}

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_RESULT_SCHEMA = (
    "doc_id long, n_chars long, n_tokens long, sections"
    " array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sections_col: str | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``n_tokens`` and token counts in ``sections`` for each row.

    ``sections_col`` names a column of (name, start, end) structs in code points, end exclusive. If
    omitted, each line, including its line break, is a section. Tokens are attributed according to
    ``rule``, so counts sum to the document total when the sections partition the text.
    ``n_crossing`` counts tokens that only partly overlap a section. Sections may overlap or leave
    gaps. Bounds are clipped to the text, and null bounds default to its start or end.

    Rows are processed independently without a shuffle, so null and duplicate ids are preserved.
    Null or empty text has no tokens or lines, and a null list has no sections. Long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    extra_cols = (
        [col(sections_col).cast(_SECTIONS_TYPE).alias("sections")]
        if sections_col
        else []
    )
    input_df = docs.select(col("doc_id").cast("long"), sanitize_text(), *extra_cols)
    return input_df.mapInArrow(
        partial(_count_token_batches, Encoder(tokenizer_path), rule), _RESULT_SCHEMA
    )


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Return ``doc_id``, the concatenated ``fields`` as ``text``, and their spans as ``sections``."""
    start, sections = lit(0), []
    for name in fields:
        end = start + length(text_or_empty(name))
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(text_or_empty, fields))
    return df.select("doc_id", text.alias("text"), array(*sections).alias("sections"))


@task
def _count_token_batches(encoder: Encoder, rule: str, batches: Batches) -> Batches:
    for batch, (starts, ends), token_offsets in encoder.spans(batches):
        char_offsets = counts_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
        get_sections = (
            _get_explicit_sections
            if "sections" in batch.column_names
            else _get_line_sections
        )
        names, lower, upper, section_offsets = get_sections(batch, char_offsets)

        # Token starts and ends are both sorted, so the interval join reduces to two binary searches.
        anchors = np.clip(
            ATTRIBUTION_RULES[rule](starts, ends), starts, np.maximum(starts, ends - 1)
        )
        n_attributed = np.searchsorted(anchors, upper) - np.searchsorted(anchors, lower)
        n_overlapping = np.searchsorted(starts, upper) - np.searchsorted(
            ends, lower, "right"
        )
        n_contained = np.maximum(
            np.searchsorted(ends, upper, "right") - np.searchsorted(starts, lower), 0
        )

        doc_starts = np.repeat(char_offsets[:-1], np.diff(section_offsets))
        sections = pa.StructArray.from_arrays(
            [
                names,
                lower - doc_starts,
                upper - doc_starts,
                n_attributed,
                (n_overlapping - n_contained) * (upper > lower),
            ],
            ["name", "start", "end", "n_tokens", "n_crossing"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": np.diff(char_offsets),
                "n_tokens": np.diff(token_offsets),
                "sections": to_list_array(sections, section_offsets),
            }
        )


def _get_line_sections(batch: pa.RecordBatch, char_offsets: np.ndarray) -> tuple:
    """Return line names, starts and ends in the concatenated texts, and per-text line offsets."""
    data, _ = flat_bytes(batch["text"])
    line_ends = np.flatnonzero(data[(data & 0xC0) != 0x80] == ord("\n")) + 1
    bounds = np.union1d(line_ends, char_offsets)
    names = pa.repeat("line", len(bounds) - 1)
    return names, bounds[:-1], bounds[1:], np.searchsorted(bounds, char_offsets)


def _get_explicit_sections(batch: pa.RecordBatch, char_offsets: np.ndarray) -> tuple:
    sections, section_offsets = flatten_lists(batch["sections"])
    names, lower, upper = sections.flatten()
    doc_starts = np.repeat(char_offsets[:-1], np.diff(section_offsets))
    doc_lengths = np.repeat(np.diff(char_offsets), np.diff(section_offsets))
    lower = np.clip(lower.fill_null(0).to_numpy(), 0, doc_lengths)
    upper = np.clip(
        upper.fill_null(int(char_offsets[-1])).to_numpy(), lower, doc_lengths
    )
    return names, doc_starts + lower, doc_starts + upper, section_offsets
