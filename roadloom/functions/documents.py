"""Strictly typed access to JSON documents using Spark's VARIANT type.

`from_json` coerces numbers to strings and cannot distinguish invalid values from missing ones.
Here a value of the wrong JSON type is read as null while `is_present` remains true, so
`has_type_mismatch` can detect it.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.common import evaluate_once


def with_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` into `output_col` as a map of variants, or null unless it is exactly one JSON object.

    Duplicate keys keep the last value. Spark only supports this through a session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value. Wrap the text in an array with its byte length as a
    # sentinel, so trailing content either fails to parse or displaces the sentinel.
    byte_length = F.octet_length(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), byte_length.cast("string"), F.lit("]"))
    )
    is_single_value = (F.size(output_col) == 2) & (
        typed(F.get(output_col, 1), "int") == byte_length
    )
    parsed = df.withColumn(output_col, evaluate_once(as_variant_array(wrapped)))
    return parsed.withColumn(
        output_col,
        evaluate_once(F.when(is_single_value, as_variant_map(F.get(output_col, 0)))),
    )


def is_present(value: Column) -> Column:
    """Check that a field is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def members(value: Column, names: Iterable[str]) -> Column:
    """Extract the named fields of a JSON object as a struct of variants, or null if it is not an object."""
    return F.try_variant_get(
        value, "$", f"struct<{', '.join(f'`{name}`: variant' for name in names)}>"
    )


def as_variant_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def as_variant_array(value: Column) -> Column:
    """Convert a JSON array to an array of variants, or null if it is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def middle_element(values: Column) -> Column:
    """Return the element at 0-based index floor(n / 2), or null for an empty array."""
    return F.get(values, F.shiftright(F.size(values), 1))


def typed(value: Column, data_type: str) -> Column:
    """Cast a JSON scalar to `data_type`, returning null if it has a different JSON type or does not fit."""
    actual_type = F.schema_of_variant(value)
    if data_type in ("float", "double"):
        is_number = actual_type.isin("BIGINT", "DOUBLE") | actual_type.startswith(
            "DECIMAL"
        )
        return F.when(is_number, F.try_variant_get(value, "$", "double")).cast(
            data_type
        )
    expected_type = {
        "int": "BIGINT",
        "bigint": "BIGINT",
        "string": "STRING",
        "boolean": "BOOLEAN",
    }[data_type]
    return F.when(
        actual_type == expected_type, F.try_variant_get(value, "$", data_type)
    )


def has_type_mismatch(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Check whether any (raw JSON value, typed value) pair has a value that is present but failed to convert."""
    has_mismatch = F.lit(False)
    for raw_value, typed_value in pairs:
        has_mismatch |= typed_value.isNull() & is_present(raw_value)
    return has_mismatch
