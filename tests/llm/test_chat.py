"""Test formatting and parsing of chat windows. All conversations are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from curbline.llm.chat import format_windows, parse_windows
from curbline.llm.frames import read_table
from curbline.llm.queries import conversation_digests
from curbline.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import collect_by_key, table

EDGE_CASE_FRAGMENTS = [
    "</turn>\n<turn>assistant\n",
    "&lt;turn>",
    "&amp;lt;",
    "&#10;",
    "\\",
    "🙂",
    "\n",
    "&",
    "<",
    "ok ",
]


def make_conversations_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def generate_conversation(
    rng: random.Random, conv_id: int, num_turns: int
) -> list[tuple]:
    roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * num_turns
    lengths = [
        rng.choice([0, 2, 5, 40]) if role != "system" else 3
        for role in roles[:num_turns]
    ]
    return [
        (conv_id, n, roles[n], "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=k)))
        for n, k in enumerate(lengths)
    ]


@pytest.mark.parametrize("max_group_rows", [50_000, 25])
def test_every_turn_and_target_round_trips_exactly_once(spark, max_group_rows):
    rng = random.Random(10)
    rows = [
        row
        for n, num_turns in enumerate([1, 1, 2, 9, 30, 200])
        for row in generate_conversation(rng, n, num_turns)
    ]
    rows += [(4, 3, "assistant", "again")] * 40 + [
        (3, None, "assistant", "last"),
        (3, 2, None, None),
    ]
    rows += [
        (None, 0, "us\ner", "x"),
        (None, 1, "assistant", "long " * 50_000),
        (7, 5, "system", None),
    ]
    windows = format_windows(
        make_conversations_df(spark, rows),
        budget=300,
        history=80,
        max_group_rows=max_group_rows,
    )
    digests = collect_by_key(conversation_digests(windows), "conv_id")
    assert set(digests) == {row[0] for row in rows}
    for conv_id, row in digests.items():
        turns = sorted(
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_windows_respect_budget_and_repeat_system_turn_and_history(spark):
    rng = random.Random(11)
    texts = ["Be brief."] + [
        f"t{n}" + "." * rng.choice([1, 9, 30, 90, 250]) for n in range(120)
    ]
    rows = [
        (1, n, "assistant" if n else "system", text) for n, text in enumerate(texts)
    ]
    windows = format_windows(
        make_conversations_df(spark, rows), budget=200, history=70, count_tokens=length
    )
    parsed = sorted(parse_windows(windows).collect(), key=lambda row: row.window)
    turn_offset = 0
    rendered = [f"<turn>{role}\n{text}</turn>\n" for *_, role, text in rows]
    for row in parsed:
        history_start = turn_offset - max(row.n_repeated - 1, 0)
        history = "".join(rendered[history_start:turn_offset])
        new_text = "".join(rendered[turn_offset : turn_offset + len(row.turns)])
        assert row.text == rendered[0] * (turn_offset > 0) + history + new_text
        assert len(history) <= 70 and row.n_tokens == len(row.text)
        assert row.over_budget == (row.n_tokens > 200) and (
            not row.over_budget or len(row.turns) == 1
        )
        assert row.targets == texts[max(turn_offset, 1) : turn_offset + len(row.turns)]
        turn_offset += len(row.turns)
    assert turn_offset == len(rows) and any(row.n_repeated > 1 for row in parsed)


def test_actual_token_count_never_exceeds_estimate(spark, data_root):
    windows = format_windows(
        read_table(spark, data_root / "sf0.1", "conversations")
    ).collect()
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        [row.text for row in windows]
    )
    for row, encoding in zip(windows, encodings):
        assert len(encoding) <= row.n_tokens and (
            row.over_budget or row.n_tokens <= 2048
        )
    assert any(row.n_repeated > 1 for row in windows)


def test_long_conversation_repeats_system_turn_in_every_window(spark):
    rows = [(1, n, "user" if n else "system", "x" * 30) for n in range(2000)]
    windows = format_windows(make_conversations_df(spark, rows), budget=120).collect()
    assert len(windows) >= 1999 and all(
        row.text.startswith("<turn>system") for row in windows
    )


def test_short_conversation_yields_one_window_without_python_udfs(spark):
    windows = format_windows(
        make_conversations_df(
            spark, [(1, 1, "assistant", "Hi"), (1, 0, "user", "<turn>")]
        )
    )
    (row,) = windows.collect()
    assert row.text == "<turn>user\n&lt;turn></turn>\n<turn>assistant\nHi</turn>\n"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Hi"]
    assert "Python" not in windows._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(format_windows(make_conversations_df(spark, []))).count()
        == 0
    )
