"""Strict parsing, canonical serialisation and schema validation for tool-call JSON arguments."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

from modulelake.sources.records import register_pickle_by_value

# {"$result": "<call id>"} references the result of another call and may replace any value.
RESULT_REF_KEY = "$result"

_JSON_TYPES = {
    type(None): ("null",),
    bool: ("boolean",),
    int: ("integer", "number"),
    float: ("number",),
    str: ("string",),
    list: ("array",),
    dict: ("object",),
}

# JSON Schema keywords that bound a number or a length, mapped to (JSON type, comparison).
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_COMBINATOR_KEYWORDS = ("allOf", "anyOf", "oneOf")
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_OTHER_KEYWORDS = (
    "type enum const pattern required properties additionalProperties items uniqueItems $ref "
    "$schema title description default examples format discriminator deprecated"
).split()


def canonical(value: Any) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        ensure_ascii=False,
        sort_keys=True,
        separators=(",", ":"),
        allow_nan=False,
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    if len(value := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return value


def _parse_number(written: str) -> int | float:
    value = float(written)
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def parse(text: str) -> Any:
    """Parse JSON that ``canonical`` can serialise, or raise ValueError.

    Whole numbers become ints.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_reject_duplicate_keys, parse_float=_parse_number
        )
        canonical(value).encode()
        list(iter_result_refs(value))
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def _is_result_ref(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_REF_KEY), str)
    )


def iter_result_refs(value: Any) -> Iterator[str]:
    """Yield the ids of the calls whose results ``value`` references."""
    if _is_result_ref(value):
        yield value[RESULT_REF_KEY]
    elif isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_result_refs(child)


def _resolve_schema_ref(root: Mapping, pointer: str) -> Mapping | bool:
    """Resolve a ``$ref`` to the root schema or one of its definitions."""
    section, _, name = pointer.removeprefix("#/").partition("/")
    if pointer != "#" and not (
        section in _DEFINITION_KEYWORDS and name in root.get(section, ())
    ):
        raise ValueError(f"the schema does not define {pointer}")
    return root if pointer == "#" else root[section][name]


def check_schema(schema: Mapping | bool, root: Mapping | None = None) -> None:
    """Reject a schema with keywords that ``iter_violations`` would silently ignore or fail on."""
    if isinstance(schema, bool):
        return
    root = root or schema
    supported = {
        *_BOUND_KEYWORDS,
        *_COMBINATOR_KEYWORDS,
        *_DEFINITION_KEYWORDS,
        *_OTHER_KEYWORDS,
    }
    if unsupported := sorted(schema.keys() - supported):
        raise ValueError(f"unsupported schema keywords: {', '.join(unsupported)}")
    if empty_combinators := [
        keyword for keyword in _COMBINATOR_KEYWORDS if not schema.get(keyword, True)
    ]:
        raise ValueError(f"{empty_combinators[0]} needs at least one schema")
    _resolve_schema_ref(root, schema.get("$ref", "#"))
    subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for keyword in ("properties", *_DEFINITION_KEYWORDS):
        subschemas += schema.get(keyword, {}).values()
    for keyword in _COMBINATOR_KEYWORDS:
        subschemas += schema.get(keyword, ())
    for subschema in subschemas:
        check_schema(subschema, root)


def _iter_combinator_violations(
    value: Any, schema: Mapping, path: str, root: Mapping
) -> Iterator[str]:
    """Yield violations of ``$ref``, ``allOf``, ``anyOf`` and ``oneOf``.

    A value that contains an unresolved result reference may match several ``oneOf`` options.
    """
    if "$ref" in schema:
        yield from iter_violations(
            value, _resolve_schema_ref(root, schema["$ref"]), path, root
        )
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path, root)
    for keyword in ("anyOf", "oneOf"):
        if options := schema.get(keyword):
            num_matches = sum(
                not any(iter_violations(value, option, path, root))
                for option in options
            )
            if (
                not num_matches
                or keyword == "oneOf"
                and num_matches > 1
                and not list(iter_result_refs(value))
            ):
                yield f"{path} {keyword}"


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$", root: Mapping | None = None
) -> Iterator[str]:
    """Yield each JSON Schema violation in ``value`` as a "<path> <keyword>" string."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or _is_result_ref(value):
        return
    actual_types = _JSON_TYPES[type(value)]
    expected_type = schema.get("type")
    if expected_type and not set(actual_types) & set(
        [expected_type] if isinstance(expected_type, str) else expected_type
    ):
        yield f"{path} type"
        return
    allowed = [schema["const"]] if "const" in schema else schema.get("enum")
    if allowed is not None and canonical(value) not in map(
        canonical, parse(canonical(allowed))
    ):
        yield f"{path} enum"
    root = root or schema
    yield from _iter_combinator_violations(value, schema, path, root)
    for keyword in sorted(schema.keys() & _BOUND_KEYWORDS):
        json_type, compare = _BOUND_KEYWORDS[keyword]
        if json_type in actual_types and not compare(
            value if json_type == "number" else len(value), schema[keyword]
        ):
            yield f"{path} {keyword}"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path} pattern"
    elif isinstance(value, list):
        if schema.get("uniqueItems") and len(set(map(canonical, value))) < len(value):
            yield f"{path} uniqueItems"
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]", root
            )
    elif isinstance(value, dict):
        missing_keys = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key} required" for key in missing_keys)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key],
                properties.get(key, additional_schema),
                f"{path}.{key}",
                root,
            )


register_pickle_by_value(__name__)
