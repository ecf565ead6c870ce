"""Helpers that render layout declarations as SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# SQL expression for a row's layout name. Matches ``Layout.name``.
LAYOUT_NAME_EXPR = "concat(mtype, '.', table_name)"


def string_literal(value: str) -> str:
    """Return a quoted and escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literal_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals, e.g. for an ``IN`` clause."""
    return ", ".join(string_literal(value) for value in values)


def string_array_literal(values: Iterable[str]) -> str:
    """Return an array literal, typed as ``ARRAY<STRING>`` even when empty."""
    literals = string_literal_list(values)
    return f"array({literals})" if literals else "CAST(array() AS ARRAY<STRING>)"


def case_when(expr: str, branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that looks up the string value of ``expr`` in ``branches``."""
    cases = " ".join(
        f"WHEN {string_literal(value)} THEN {result}"
        for value, result in branches.items()
    )
    return f"CASE {expr} {cases} ELSE {otherwise} END" if cases else otherwise
