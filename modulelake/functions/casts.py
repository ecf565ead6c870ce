"""Lenient casts that never raise. A value is uncastable if it is non-null but casts to null."""

from __future__ import annotations

from pyspark.sql.types import DataType, FractionalType, StringType

_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"

# Accepted string representations of booleans.
_TRUE_VALUES = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
_FALSE_VALUES = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")


def _full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches, ignoring case and surrounding ASCII whitespace."""
    return rf"{text} RLIKE r'(?i)^\s*(?:{pattern})\s*\z'"


def parse_int(text: str, target_type: str = "int") -> str:
    """Parse a decimal number, rounding half away from zero: ' 7', '07', '+7' and '6.5' all give 7.

    Nearly all values are canonical integers, so a fast path handles those without a regex.
    """
    direct_cast = f"try_cast({text} AS {target_type})"
    rounded_cast = f"try_cast(try_cast({text} AS DECIMAL(20, 0)) AS {target_type})"
    return (
        f"CASE WHEN CAST({direct_cast} AS STRING) = {text} THEN {direct_cast} "
        f"WHEN {_full_match(text, _DECIMAL_PATTERN)} THEN {rounded_cast} END"
    )


def parse_boolean(text: str) -> str:
    """Parse a boolean from a string such as '1', 'Yes' or ' off '."""
    return (
        f"CASE WHEN {_full_match(text, '|'.join(_TRUE_VALUES))} THEN true "
        f"WHEN {_full_match(text, '|'.join(_FALSE_VALUES))} THEN false END"
    )


def cast_value(
    value: str, target_type: str, source_type: DataType = StringType()
) -> str:
    """Cast a value from the Spark type ``source_type`` to a layout's field type."""
    if source_type.simpleString() == target_type:
        return value
    if target_type == "string":
        return f"CAST({value} AS STRING)"
    if target_type == "boolean":
        return parse_boolean(cast_value(value, "string", source_type))
    if isinstance(source_type, FractionalType):
        return (
            f"try_cast(IF({value} % 1 = 0, {value}, round({value})) AS {target_type})"
        )
    return parse_int(cast_value(value, "string", source_type), target_type)


def is_uncastable(
    value: str, target_type: str, source_type: DataType = StringType()
) -> str:
    """Check whether a value is non-null but cannot be cast to ``target_type``."""
    return f"({value} IS NOT NULL AND {cast_value(value, target_type, source_type)} IS NULL)"
