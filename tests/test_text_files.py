"""Tests for loading CSV and JSON Lines files. All malformed records are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from curbline import BuildError
from curbline.jobs.load import (
    LoadReport,
    load_file,
    load_text,
    malformed_table,
    raw_table,
)
from curbline.operators import joins
from curbline.sources.text_files import read_records
from curbline.sources.text_lines import assemble_csv_records, read_lines
from tests.building import FILE_ARROW_SCHEMA, generate_edge_case_trips, write
from tests.comparing import to_sorted_rows
from tests.test_plans import get_query_plan

COLUMNS = "id bigint, note string, at timestamp_ntz, fare double"
EDGE_CASE_NOTES = [
    None,
    "",
    "NULL",
    " pad ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    '"\n"',
    "\\",
    "\0",
    "é🚕\u2028",
]


def to_csv_text(rows: list, line_ending: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_STRINGS, lineterminator=line_ending).writerows(
        rows
    )
    return buffer.getvalue()


@pytest.fixture
def read(spark, tmp_path):
    """Return a parser mapping each record's line number to its values, or raw text if malformed."""

    def parse_records(
        text: str | bytes, file_format: str, schema_ddl: str = COLUMNS, **options
    ) -> dict:
        path = tmp_path / "landed"
        schema = StructType.fromDDL(schema_ddl)
        path.write_bytes(text if isinstance(text, bytes) else text.encode())
        records_df = read_records(
            spark, str(path), file_format, schema, **options
        ).sort("line")
        return {
            row.line: row.text if row.fault else tuple(row.values)
            for row in records_df.collect()
        }

    return parse_records


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("columns", ["a string", "a string, b string, c string"])
def test_csv_strings_round_trip_across_file_splits(read, settings, ending, columns):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    rng = random.Random(9)
    column_names = columns.split()[::2]

    def random_text() -> str | None:
        return rng.choice(
            [*EDGE_CASE_NOTES, *["".join(rng.choices(EDGE_CASE_NOTES[1:], k=4))] * 9]
        )

    rows = [tuple(random_text() for _ in column_names) for _ in range(400)]
    rows = [row for row in rows if row != (None,)]
    assert (
        list(read(to_csv_text([column_names, *rows], ending), "csv", columns).values())
        == rows
    )


def test_malformed_csv_records_do_not_affect_adjacent_records(read):
    lines = [
        "\ufeffID,note,at,fare",
        '1,"two',
        'lines",2023-03-12 02:30:00.000001,-0.0',
        '2,"cut within its quo',
        "3,,,",
        "4,short",
        '5,"again',
        '",,1E-7',
        "",
        "6,x,,refund",
        '7,5" nail,,',
        "8,x,,1.0,extra",
        "9.5,x,,",
        "10,x,2023-01-01,",
        "11,x,2023-01-01 00:00:00.0000001,",
        "12,x,2023-01-01 00:00:00+01:00,",
        "13,x,,1d",
        "14,NULL,2023-01-01T00:00,Infinity",
    ]
    assert read("\n".join(lines), "csv") == {
        **{
            line_number: lines[line_number - 1]
            for line_number in (4, 6, *range(10, 18))
        },
        2: (1, "two\nlines", datetime(2023, 3, 12, 2, 30, 0, 1), 0.0),
        5: (3, None, None, None),
        7: (5, "again\n", None, 1e-7),
        18: (14, "NULL", datetime(2023, 1, 1), float("inf")),
    }


def test_single_line_records_skip_shuffle_despite_many_multiline_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 100)
    rows = [(n, "two\nlines" if n % 4 == 0 else "one line") for n in range(2000)]
    (tmp_path / "landed").write_text(to_csv_text(rows))
    records_df = assemble_csv_records(
        read_lines(spark, str(tmp_path / "landed")), width=2, max_lines=9
    )
    single_line_plan = get_query_plan(records_df).split("Union")[1].split("FileScan")[0]
    assert "Exchange" not in single_line_plan and records_df.count() == len(rows)


def test_malformed_json_records_do_not_affect_adjacent_records(read):
    malformed = [
        '{"id":1',
        '{"id":1,"note":"cut',
        '{"id":1}{"id":2}',
        '{"id":1}}',
        '[{"id":1}]',
        "null",
        "{'id':1}",
        '{"id":1.5}',
        '{"id":"1"}',
        '{"fare":"refund"}',
        '{"fare":""}',
        '{"note":5}',
        '{"at":1672531200}',
        '{"at":"soon"}',
    ]
    valid = {
        "{}": (None, None, None, None),
        '{"note":null,"other":[1],"id":1}\r': (1, None, None, None),
        '{"note":"","fare":2}': (None, "", None, 2.0),
        '{"note":"null","at":"2023-03-12T02:00"}': (
            None,
            "null",
            datetime(2023, 3, 12, 2),
            None,
        ),
    }
    actual = read("\n".join([*malformed, " ", *valid]), "json")
    assert list(actual.values()) == [*malformed, *valid.values()]


def test_values_altered_by_casting_are_malformed(read):
    schema_ddl = "price decimal(4,2), day date, paid boolean, note string"
    csv_bytes = b"price,day,paid,note\n1.500,2023-01-02,true,\n1.005,,,\n100,,,\n,2023,,\n,,y,\n,,,\xff"
    actual = read(csv_bytes, "csv", schema_ddl)
    assert actual.pop(2) == (Decimal("1.5"), date(2023, 1, 2), True, None)
    assert [type(record) for record in actual.values()] == [str] * 5


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_load_matches_parquet_load(warehouse, tmp_path, file_format):
    rows = generate_edge_case_trips(random.Random(10), 300)
    text_by_format = {
        "csv": to_csv_text([FILE_ARROW_SCHEMA.names, *(row.values() for row in rows)]),
        "json": "".join(json.dumps(row, default=str) + "\n" for row in rows),
    }
    (tmp_path / "landed").write_text(
        text_by_format[file_format] + "2,2023", encoding="utf-8"
    )
    report = load_text(warehouse, str(tmp_path / "landed"), file_format)
    load_file(warehouse, write(tmp_path / "trips.parquet", rows), "wanted")
    assert report == LoadReport(len(rows) + 1, len(rows), 1)
    actual_df, expected_df = (
        raw_table(warehouse, *args).read() for args in ([], ["wanted"])
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, to_sorted_rows(actual_df))) == sorted(
        map(repr, to_sorted_rows(expected_df))
    )
    assert malformed_table(warehouse).read().first().text == "2,2023"


def test_failed_load_preserves_raw_and_malformed_tables(warehouse, tmp_path):
    def load_csv(text: str) -> LoadReport:
        (tmp_path / "landed").write_text(text)
        return load_text(
            warehouse, str(tmp_path / "landed"), "csv", StructType.fromDDL(COLUMNS)
        )

    assert load_csv("id,note,at,fare\n1,,,\n2,,x,y") == LoadReport(2, 1, 1)
    with pytest.raises(ValueError, match="does not start with the header"):
        load_csv("note,id,at,fare\n")
    with pytest.raises(BuildError, match="does not fit 64-bit nanoseconds"):
        load_csv("id,note,at,fare\n1,,2300-01-01 00:00:00,")
    assert raw_table(warehouse).read().count() == 1
    assert malformed_table(warehouse).read().first().fault == "wrong type: at,fare"
