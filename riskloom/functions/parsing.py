"""Strict CSV and JSON parsing. Invalid values become null without affecting other fields."""

import math
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from riskloom.functions.numeric import finite_or_null
from riskloom.functions.sql_text import quoted

# Supported CSV column types, ordered from narrowest to widest.
FIELD_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_NUMERIC_PATTERN = "[^0123456789+.,eE -]"

# An RFC 4180 field: either quoted with embedded quotes doubled, or without quotes and commas.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Spark inlines a projected expression into every filter that references it. It does not inline
    generator output, so this uses a generator that yields exactly one row.
    """
    return F.explode(F.array(expression))


def csv_fields(line: Column) -> Column:
    """Split a line on every comma and trim spaces from each field. Quoting is not handled."""
    return F.transform(F.split(line, ","), lambda field: F.trim(field))


def unquoted_fields(line: Column) -> Column:
    """Parse a single RFC 4180 record into unquoted fields, or return null if it is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    is_well_formed = line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(is_well_formed, F.transform(fields, unquote))


def parse_csv_numbers(line: Column) -> Column:
    """Parse a line's fields as doubles, with null for any that is not an ASCII decimal number.

    A plain cast would also accept ``NaN``, ``1f``, ``0x1p3`` and tabs, so letters and control
    characters are masked first. Numbers too large for a double overflow to infinity.
    """
    return F.split(F.regexp_replace(line, _NON_NUMERIC_PATTERN, "?"), ",").try_cast(
        "array<double>"
    )


def nullify_infinities(numbers: Column) -> Column:
    """Replace infinite array elements with null. Only arrays that contain one are rebuilt."""
    has_infinity = F.array_contains(numbers, math.inf) | F.array_contains(
        numbers, -math.inf
    )
    return F.when(has_infinity, F.transform(numbers, finite_or_null)).otherwise(numbers)


def infer_field_type(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest matching type; null for an empty field."""
    bigint_value = field.try_cast("bigint")
    integer_type = (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), FIELD_TYPES.index("int"))
        .when(bigint_value.isNotNull(), FIELD_TYPES.index("bigint"))
        .otherwise(FIELD_TYPES.index("double"))
    )
    return (
        F.when(field.rlike(_INTEGER_PATTERN), integer_type)
        .when(
            field.rlike(_DECIMAL_PATTERN) | (field == "NaN"),
            FIELD_TYPES.index("double"),
        )
        .when(field != "", FIELD_TYPES.index("string"))
    )


def parse_json_fields(json_text: Column, schema: StructType) -> Column:
    """Parse the JSON fields declared in ``schema``, reading each leaf value as a variant."""
    return F.from_json(json_text, _to_variant_schema(schema), _STRICT_JSON_OPTIONS)


def _to_variant_schema(data_type: DataType) -> str:
    if not isinstance(data_type, StructType):
        return "variant"
    fields = (
        f"{quoted(field.name)}: {_to_variant_schema(field.dataType)}"
        for field in data_type
    )
    return f"struct<{', '.join(fields)}>"


def is_complete_json_object(json_text: Column) -> Column:
    """Return true where the text is exactly one complete JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect this, a
    sentinel field is inserted before the final brace; it is parsed only if that brace closes the
    first object. The sentinel name is unique per call, so it cannot collide with the input.
    """
    sentinel, corrupt_col = (f"{name}_{uuid.uuid4().hex}" for name in ("end", "error"))
    with_sentinel = F.regexp_replace(
        json_text, r"\}[ \t\r\n]*+\z", f', "{sentinel}": true}}'
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": corrupt_col}
    parsed = F.from_json(
        with_sentinel, f"{sentinel} boolean, {corrupt_col} string", options
    )
    return F.exists(
        F.array(parsed), lambda x: x[sentinel].isNotNull() & x[corrupt_col].isNull()
    )


def cast_json_value(variant: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, or return null if it is incompatible.

    Strings and numbers are never coerced to each other.
    """
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                cast_json_value(variant[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
        )
    source_type = F.schema_of_variant(variant)
    value = variant.try_cast(data_type)
    if isinstance(data_type, StringType):
        return F.when(source_type == "STRING", value)
    if isinstance(data_type, IntegralType):
        return F.when(source_type == "BIGINT", value)
    if isinstance(data_type, DoubleType):
        return F.when(
            F.substring_index(source_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE"),
            value,
        )
    raise TypeError(f"JSON members cannot be read as {data_type.simpleString()}")
