"""Parse a DataFrame of raw CSV lines into typed records.

The input has ``line_id``, ``file_name``, ``line_no`` and ``line_text`` columns, and line 1 of each
file is its header. Spaces around fields are ignored. Only ``parse_named_csv`` supports quoted
fields; the strict parsers split on every comma.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_binary
from riskloom.functions.parsing import (
    FIELD_TYPES,
    csv_fields,
    parse_csv_numbers,
    evaluate_once,
    infer_field_type,
    unquoted_fields,
    nullify_infinities,
)
from riskloom.functions.sql_text import quoted
from riskloom.functions.vectors import column_names
from riskloom.operators.joins import lookup_join
from riskloom.runtime import repartition_small_scan

# Rejection reasons for lines that are not data records, as opposed to records with invalid fields.
_NON_RECORD_REASONS = ("blank", "header", "field_count")


def parse_lines(
    lines_df: DataFrame, columns: Sequence[str], header_marker: str | None = None
) -> DataFrame:
    """Parse each line after the header into the numeric ``columns``, with the label first.

    Adds the columns (null where a field is not a finite decimal number) and ``bad_fields``, the
    count of such fields that are non-empty. ``reason`` is null for lines valid for training,
    otherwise the first that applies of ``blank``, ``header``, ``field_count``, ``not_numeric``,
    ``missing`` and ``bad_label``. For the last three, ``field_no`` is the first offending field.

    A line is a repeated header if its first field equals ``header_marker``, which defaults to the
    label column name. Supports streaming DataFrames.
    """
    text = F.col("line_text")
    numbers = F.col("_numbers")
    states = F.col("_states")
    has_expected_field_count = F.size(numbers) == len(columns)
    # Classify individual fields only for the few lines that are not fully numeric.
    field_states = F.when(
        has_expected_field_count & F.exists(numbers, lambda number: number.isNull()),
        F.zip_with(csv_fields(text), numbers, _classify_field),
    )
    reason = (
        F.when(text.isNull() | (F.trim(text) == ""), "blank")
        .when(
            F.trim(F.substring_index(text, ",", 1)) == (header_marker or columns[0]),
            "header",
        )
        .when(~has_expected_field_count, "field_count")
        .when(F.array_contains(states, "not_numeric"), "not_numeric")
        .when(states.isNotNull(), "missing")
        .when(~is_binary(numbers[0]), "bad_label")
    )
    field_no = F.when(F.col("reason") == "bad_label", 1).when(
        ~F.col("reason").isin(*_NON_RECORD_REASONS),
        F.array_position(states, F.col("reason")),
    )
    bad_field_count = F.array_size(states) - F.array_size(
        F.array_remove(states, "not_numeric")
    )
    return (
        _with_parsed_numbers(lines_df.filter(F.col("line_no") != 1))
        .withColumn("_states", field_states)
        .withColumn("reason", reason)
        .select(
            *lines_df.columns,
            *_extract_numeric_columns(columns),
            F.coalesce(bad_field_count, F.lit(0)).alias("bad_fields"),
            "reason",
            field_no.cast("int").alias("field_no"),
        )
    )


def _extract_numeric_columns(columns: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"get(_numbers, {i}) AS {quoted(name)}")
        for i, name in enumerate(columns)
    ]


def _classify_field(field: Column, number: Column) -> Column:
    return (
        F.when(number.isNotNull(), "ok")
        .when(field == "", "missing")
        .otherwise("not_numeric")
    )


def _with_parsed_numbers(lines_df: DataFrame) -> DataFrame:
    parsed_df = lines_df.withColumn(
        "_numbers", evaluate_once(parse_csv_numbers(F.col("line_text")))
    )
    return parsed_df.withColumn("_numbers", nullify_infinities(F.col("_numbers")))


def is_record() -> Column:
    """Return a predicate for data lines with the expected field count, even with invalid values."""
    return F.col("reason").isNull() | ~F.col("reason").isin(*_NON_RECORD_REASONS)


def is_accepted() -> Column:
    """Return a predicate for parsed lines that are valid for training."""
    return F.col("reason").isNull()


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their location, reason and raw text."""
    return parsed_df.filter(~is_accepted()).select(
        "line_id", "file_name", "line_no", "reason", "field_no", "line_text"
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    first_lines_df = lines_df.filter(
        (F.col("line_no") == 1) & F.col("line_text").isNotNull()
    )
    return first_lines_df.groupBy("file_name").agg(
        F.min_by("line_text", "line_id").alias("_header")
    )


def _filter_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Keep lines whose field count matches their file's header, excluding repeated headers."""
    text = F.col("line_text")
    header_counts_df = headers_df.withColumn("_commas", _comma_count(F.col("_header")))
    return lookup_join(
        repartition_small_scan(lines_df).filter(F.col("line_no") != 1),
        header_counts_df,
        ["file_name"],
    ).filter((text != F.col("_header")) & (_comma_count(text) == F.col("_commas")))


def _comma_count(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema: its column names and the narrowest type that fits each column."""
    headers_df = _extract_headers(lines_df)
    inferred_types_df = (
        _filter_data_lines(lines_df, headers_df)
        .select(
            "file_name",
            F.posexplode(F.split("line_text", ",")).alias("position", "field"),
        )
        .select(
            "file_name", "position", infer_field_type(F.trim("field")).alias("type")
        )
        .groupBy("file_name", "position")
        .agg(F.max("type").alias("type"), F.count("type").alias("n_values"))
    )
    column_names_df = headers_df.select(
        "file_name",
        F.posexplode(csv_fields(F.col("_header"))).alias("position", "column_name"),
    )
    return column_names_df.join(
        inferred_types_df, ["file_name", "position"], "left"
    ).select(
        "file_name",
        (F.col("position") + 1).alias("field_no"),
        "column_name",
        F.coalesce(F.get(F.lit(list(FIELD_TYPES)), "type"), F.lit("string")).alias(
            "data_type"
        ),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )


def parse_by_header(
    lines_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Parse numeric ``columns`` by header name from files with differing schemas.

    Name matching is ASCII case-insensitive and uses the first occurrence of a duplicate name. A
    value is null if the file lacks the column or the field is not a finite decimal number.
    """
    headers_df = _extract_headers(lines_df).withColumn(
        "_positions", _positions(csv_fields, columns)
    )
    value_exprs = [
        f"get(_numbers, _positions[{i}]) AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return _with_parsed_numbers(_filter_data_lines(lines_df, headers_df)).selectExpr(
        *map(quoted, keep), *value_exprs
    )


def _positions(
    split_fields: Callable[[Column], Column], columns: Sequence[str]
) -> Column:
    """Return each column's first 0-based index in ``_header`` (ignoring ASCII case), or -1."""

    def normalize_name(name: Column) -> Column:
        return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)

    header_names = F.transform(
        F.coalesce(split_fields(F.col("_header")), F.array()), normalize_name
    )
    return F.transform(
        column_names(columns),
        lambda name: F.array_position(header_names, normalize_name(name)).cast("int")
        - 1,
    )


def parse_named_csv(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse standard CSV lines, selecting the numeric ``columns`` (label first) by header name.

    Each line is one RFC 4180 record. Fields may be quoted and in any order, and extra columns are
    ignored. ``reason`` is null for lines valid for training, otherwise the first that applies of
    ``lacks_column``, ``malformed``, ``field_count``, ``not_numeric`` and ``bad_label``.
    """
    layouts_df = _extract_headers(lines_df).select(
        "file_name",
        _positions(unquoted_fields, columns).alias("_positions"),
        F.size(unquoted_fields(F.col("_header"))).alias("_width"),
    )
    valid_layouts_df = layouts_df.filter(F.array_min("_positions") >= 0)
    data_df = lookup_join(
        repartition_small_scan(lines_df).filter(F.col("line_no") != 1),
        valid_layouts_df,
        ["file_name"],
        "left",
    )
    fields = F.col("_fields")
    numbers = F.col("_numbers")
    # Mask embedded commas so the selected fields can be concatenated and parsed as one line.
    field_exprs = [
        f"replace(get(_fields, _positions[{i}]), ',', '?')" for i in range(len(columns))
    ]
    projected_line = F.expr(f"concat_ws(',', {', '.join(field_exprs)})")
    reason = (
        F.when(F.col("_width").isNull(), "lacks_column")
        .when(fields.isNull(), "malformed")
        .when(F.size(fields) != F.col("_width"), "field_count")
        .when(F.exists(numbers, lambda number: number.isNull()), "not_numeric")
        .when(~is_binary(numbers[0]), "bad_label")
    )
    return (
        data_df.withColumn(
            "_fields", evaluate_once(unquoted_fields(F.col("line_text")))
        )
        .withColumn("_numbers", evaluate_once(parse_csv_numbers(projected_line)))
        .withColumn("_numbers", nullify_infinities(numbers))
        .select(
            *lines_df.columns,
            *_extract_numeric_columns(columns),
            reason.alias("reason"),
        )
    )


def find_files_missing_columns(
    lines_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the files ``parse_named_csv`` rejects entirely, with their ``missing`` columns."""
    files_df = (
        lines_df.select("file_name")
        .distinct()
        .join(_extract_headers(lines_df), "file_name", "left")
    )
    missing_columns = F.zip_with(
        column_names(columns),
        _positions(unquoted_fields, columns),
        lambda name, position: F.when(position < 0, name),
    )
    report_df = files_df.select(
        "file_name", F.array_compact(missing_columns).alias("missing")
    )
    return report_df.filter(F.size("missing") > 0)
