"""Read landed CSV and JSON Lines files against a declared schema, without lossy casts.

A record is malformed if it is truncated, is not valid UTF-8, or has a value that does not match its
column's type. This includes values with more decimal places than the type allows, which a cast
would round.

- CSV files need a header with the schema's column names in order (case-insensitive). An empty field
  is null, ``""`` is the empty string, and ``NULL`` is a literal string.
- JSON files have one object per line. A null or missing key is null, and keys that are not in the
  schema (case-sensitive) are ignored. Strings, dates and timestamps are quoted and numbers are not,
  except for NaN and the infinities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    is_valid_utf8,
    lit,
    lower,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from curbline.functions.lists import concat_matching_names
from curbline.sources.text_lines import (
    parse_csv_fields,
    assemble_csv_records,
    read_lines,
)

TEXT_FORMATS = ("csv", "json")
MAX_RECORD_LINES = 100_000

# Accepted formats for the types where Spark's casts are too lenient.
_DATE_PATTERN = r"[+-]?\d{4,6}-\d\d-\d\d"
_FLOAT_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))"
_TYPE_PATTERNS = {
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r"[ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?",
    DoubleType: _FLOAT_PATTERN,
    FloatType: _FLOAT_PATTERN,
    BooleanType: "(?i:true|false)",
}
_JSON_QUOTED_TYPES = (StringType, DateType, TimestampNTZType)


def read_records(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read each record at ``path`` with its ``file`` and starting ``line``, skipping blank lines.

    A valid record has its parsed ``values``. A malformed one has its raw ``text`` instead, and a
    ``fault`` message that lists any columns with invalid values. If a CSV record spans more than
    ``max_record_lines``, each line is validated separately. A mismatched header raises ValueError.
    """
    if file_format not in TEXT_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(TEXT_FORMATS)}"
        )
    supported_types = (StringType, IntegralType, DecimalType, *_TYPE_PATTERNS)
    if unsupported := [
        field.name
        for field in schema
        if not isinstance(field.dataType, supported_types)
    ]:
        raise ValueError(
            f"text files cannot hold the types of: {', '.join(unsupported)}"
        )
    lines_df = read_lines(spark, path)
    if file_format == "csv":
        return _validate_records(_parse_csv(lines_df, schema, max_record_lines), schema)
    return _validate_records(_parse_json(lines_df, schema), schema)


def _parse_csv(lines_df: DataFrame, schema: StructType, max_lines: int) -> DataFrame:
    """Parse CSV lines into records with ``is_whole``, ``given`` and ``values`` columns.

    ``is_whole`` marks well-formed records, ``given`` flags the fields that are non-null in the
    input, and ``values`` holds the typed values.
    """
    fields = parse_csv_fields(col("text"))
    expected_header = lit([name.lower() for name in schema.names])
    headers_df = lines_df.filter("line = 1")
    if bad_header := headers_df.filter(
        ~transform(fields, lower).eqNullSafe(expected_header)
    ).first():
        raise ValueError(
            f"{bad_header.file} does not start with the header {','.join(schema.names)}"
        )

    records_df = assemble_csv_records(
        lines_df.filter("line > 1"), len(schema), max_lines
    )
    if len(schema) > 1:
        records_df = records_df.filter(~col("text").isin("", "\r"))
    raw_values = {
        field.name: get("fields", index) for index, field in enumerate(schema)
    }
    return records_df.withColumn("fields", fields).withColumns(
        {
            "is_whole": size("fields") == len(schema),
            "given": _build_struct(
                {name: text.isNotNull() for name, text in raw_values.items()}
            ),
            "values": _build_struct(
                {f.name: _parse_value(raw_values[f.name], f.dataType) for f in schema}
            ),
        }
    )


def _parse_json(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines into records with the same result columns as ``_parse_csv``.

    Spark's parser is strict about numbers but coerces any value to a string, so types it does not
    parse strictly are read as variants, which show whether a value was quoted. It also ignores
    trailing content after an object, so each line is parsed as the first field of a wrapper object
    that must be read to its end.
    """

    def is_parsed_strictly(data_type: DataType) -> bool:
        return not isinstance(data_type, (DecimalType, *_JSON_QUOTED_TYPES))

    record_schema = StructType()
    for field in schema:
        record_schema.add(
            field.name,
            field.dataType if is_parsed_strictly(field.dataType) else "variant",
        )
    wrapper_schema = (
        StructType()
        .add("record", record_schema)
        .add("ended", "boolean")
        .add("broken", "string")
    )
    wrapped_json = concat(lit('{"record":'), "text", lit(',"ended":true}'))
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}

    is_present, values = {}, {}
    for field in schema:
        json_value = col("parsed.record")[field.name]
        is_present[field.name], values[field.name] = json_value.isNotNull(), json_value
        if not is_parsed_strictly(field.dataType):
            text = json_value.try_cast("string")
            is_quoted = schema_of_variant(json_value) == "STRING"
            has_valid_quoting = is_quoted == isinstance(
                field.dataType, _JSON_QUOTED_TYPES
            )
            is_present[field.name] = text.isNotNull()
            values[field.name] = when(
                has_valid_quoting, _parse_value(text, field.dataType)
            )
    records_df = lines_df.filter(col("text").rlike(r"\S"))
    is_well_formed = expr(
        "parsed.ended AND parsed.broken IS NULL AND parsed.record IS NOT NULL"
    )
    return records_df.withColumn(
        "parsed", from_json(wrapped_json, wrapper_schema, options)
    ).withColumns(
        {
            "is_whole": is_well_formed,
            "given": _build_struct(is_present),
            "values": _build_struct(values),
        }
    )


def _validate_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    type_mismatches = {
        name: col("given")[name] & col("values")[name].isNull() for name in schema.names
    }
    error_message = (
        when(~is_valid_utf8("text"), "not UTF-8")
        .when(expr("is_whole IS NOT TRUE"), "not a whole record of these columns")
        .when(col("wrong") != "", concat(lit("wrong type: "), "wrong"))
    )
    validated_df = records_df.withColumn(
        "wrong", concat_matching_names(type_mismatches)
    ).withColumn("fault", error_message)
    return validated_df.selectExpr(
        "file",
        "line",
        "fault",
        "IF(fault IS NULL, NULL, text) AS text",
        "IF(fault IS NULL, values, NULL) AS values",
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is not a valid value of that type."""
    pattern = _TYPE_PATTERNS.get(type(data_type))
    if isinstance(data_type, DecimalType):
        pattern = rf"[+-]?\d*(\.\d{{0,{data_type.scale}}}0*)?"
    value = text.try_cast(data_type)
    return when(text.rlike(f"^{pattern}\\z"), value) if pattern else value


def _build_struct(columns: dict[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))
