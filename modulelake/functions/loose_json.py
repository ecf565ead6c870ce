"""Parse loosely typed JSON. Fields are declared as VARIANT and coerced with these expressions."""

from __future__ import annotations

from collections.abc import Iterable

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_RAW_NUMBER_KEY = "number_as_written"


def strip_byte_order_mark(text: str) -> str:
    """Strip one leading U+FEFF, which JSON parsers reject."""
    return rf"IF(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one well-formed JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed
    as the first of two array elements, and the second, a sentinel, must hold the text's digest.
    """
    digest = f"sha2({text}, 256)"
    array_json = f"""concat('[', {text}, ',{{"end_mark":"', {digest}, '"}}]')"""
    parsed = f"from_json({array_json}, 'ARRAY<STRUCT<end_mark: STRING>>', {_STRICT_JSON_OPTIONS})"
    return rf"coalesce({text} RLIKE r'^\s*\{{' AND get({parsed}, 1).end_mark = {digest}, false)"


def wrap_number_literals(document: str, fields: Iterable[str]) -> str:
    """Wrap number literals in ``fields`` that parsing would normalize, such as 1.50 or 1e3.

    ``as_string`` and ``unwrap_number_literals`` remove the wrapper. Until then, any existing key
    that could collide with the wrapper key is escaped with an extra underscore.
    """
    escaped = (
        rf"""regexp_replace({document}, r'("{_RAW_NUMBER_KEY}_*+)("\s*+:)', '$1_$2')"""
    )
    document = f"IF(contains({document}, '{_RAW_NUMBER_KEY}'), {escaped}, {document})"
    number_pattern = r"-?\d++[.eE][-+.\deE]++|-0|-?\d{19,}"
    field_pattern = rf'("(?:{"|".join(fields)})"\s*:\s*)({number_pattern})'
    wrapped = f"""regexp_replace({document}, r'{field_pattern}', '$1{{"{_RAW_NUMBER_KEY}":"$2"}}')"""
    # Few documents contain such a literal, and matching is far cheaper than replacing.
    return rf"IF({document} RLIKE r':\s*+(?=[-\d])(?:{number_pattern})', {wrapped}, {document})"


def unwrap_number_literals(json_text: str) -> str:
    """Reverse ``wrap_number_literals`` in compact JSON text."""
    unwrapped = rf"""regexp_replace({json_text}, r'\{{"{_RAW_NUMBER_KEY}":"([^"]*)"\}}', '$1')"""
    return f"""regexp_replace({unwrapped}, '("{_RAW_NUMBER_KEY}_*)_":', '$1":')"""


def as_string(value: str) -> str:
    """Return strings unchanged, numbers and booleans as written, and arrays and objects as null."""
    text = f"CAST({value} AS STRING)"
    # schema_of_variant is slow, so only call it on the few values that end in '}' or ']'.
    is_container = (
        f"(endswith({text}, '}}') OR endswith({text}, ']')) "
        f"AND schema_of_variant({value}) <> 'STRING'"
    )
    return f"IF({is_container}, try_variant_get({value}, '$.{_RAW_NUMBER_KEY}', 'STRING'), {text})"


def as_boolean(value: str) -> str:
    """Convert JSON booleans and the strings 'true' and 'false' to boolean; all else is null."""
    return f"CASE CAST({value} AS STRING) WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_string_array(value: str) -> str:
    """Convert to a string array. A non-array value becomes a one-element array; null stays null."""
    elements = f"coalesce(try_cast({value} AS ARRAY<VARIANT>), array({value}))"
    return (
        f"IF({value} IS NULL OR is_variant_null({value}), NULL, "
        f"transform({elements}, element -> {as_string('element')}))"
    )


def as_integer(value: str) -> str:
    """Convert an integral JSON number to BIGINT; all else, including the string '7', is null."""
    bigint_value = f"try_cast({value} AS BIGINT)"
    return (
        f"CASE WHEN schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' "
        f"AND try_cast({value} AS DECIMAL(38, 18)) = {bigint_value} THEN {bigint_value} END"
    )
