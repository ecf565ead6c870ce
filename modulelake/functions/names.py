"""Parse module metadata from file names of the form ``<abr>[.<type>].SQLite3``."""

from __future__ import annotations

from modulelake.functions.text import string_literal_list
from modulelake.layouts import MODULE_TYPES

MODULE_EXTENSION = ".SQLite3"


def is_module_file(path: str) -> str:
    """Check whether a relative path is a top-level, non-hidden module file."""
    return (
        f"(endswith({path}, '{MODULE_EXTENSION}') "
        f"AND NOT contains({path}, '/') AND NOT startswith({path}, '.'))"
    )


def module_name(path: str) -> str:
    """Return a module file's path without its extension."""
    return f"substring({path}, 1, length({path}) - {len(MODULE_EXTENSION)})"


def abbreviation(name: str) -> str:
    """Return the first dot-separated segment."""
    return f"substring_index({name}, '.', 1)"


def module_type(module: str) -> str:
    """Return the last dot-separated segment, 'bible' if there is no dot, or null if unknown."""
    last_segment = f"substring_index({module}, '.', -1)"
    return (
        f"CASE WHEN NOT contains({module}, '.') THEN 'bible' "
        f"WHEN {last_segment} IN ({string_literal_list(MODULE_TYPES)}) THEN {last_segment} END"
    )


def catalog_type(module: str) -> str:
    """Return the unvalidated second dot segment, or 'bible'. Used by jobs without a ledger."""
    return f"coalesce(nullif(split_part({module}, '.', 2), ''), 'bible')"


def extracted_file_name(member: str, entry_stem: str) -> str:
    """Prefix an archive member named like '.SQLite3' with the stem from its registry entry."""
    return f"IF(startswith({member}, '.'), concat(coalesce({entry_stem}, ''), {member}), {member})"
