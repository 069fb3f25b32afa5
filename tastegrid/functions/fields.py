"""Strict text field parsing, with no trimming, unquoting or lenient coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from narrowest to widest: each type can be widened to any later one.
FIELD_TYPES = ("int", "bigint", "double", "string")

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.when(text != "", text)
    pattern = NUMBER_PATTERN if data_type == "double" else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def narrowest_type(text: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that fits the field, or null if it is empty."""
    fits_int = parse_field(text, "bigint").between(-(2**31), 2**31 - 1)
    conditions = (fits_int, ~fits_int, text.rlike(NUMBER_PATTERN), text != "")
    return F.coalesce(
        *[
            F.when(condition, type_index)
            for type_index, condition in enumerate(conditions)
        ]
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Extract a JSON number from a variant, returning null for other types, including numeric strings."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def is_json_object(text: Column) -> Column:
    """Check that the text is a single complete JSON object with no trailing content."""
    # The JSON parser stops after the first value. Wrapping the text in an array makes trailing content an error.
    n_values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return text.rlike(r"(?s)\A\s*\{.*\}\s*\z") & n_values.eqNullSafe(1)
