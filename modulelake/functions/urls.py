"""Mirror URL helpers: ``{alias}name`` masks, host templates and failover order."""

from __future__ import annotations

# Only these characters are percent-encoded before a URL is fetched.
URL_ESCAPES = {" ": "%20", "◇": "%E2%97%87"}


def mask_alias(mask: str) -> str:
    """Extract the alias: the text before the first '}', without its first character."""
    return f"substring(substring_index({mask}, '}}', 1), 2)"


def mask_name(mask: str) -> str:
    """Extract the name: the text after the first '}', up to the next '}' if there is one."""
    return f"split_part({mask}, '}}', 2)"


def expand_url(template: str, name: str) -> str:
    """Substitute the name for every '%s' in a host's URL template."""
    return f"replace({template}, '%s', {name})"


def escape_url(url: str) -> str:
    """Percent-encode the characters in ``URL_ESCAPES``. This is idempotent."""
    for character, escaped in URL_ESCAPES.items():
        url = f"replace({url}, '{character}', '{escaped}')"
    return url


def sort_mirrors(mirrors: str) -> str:
    """Sort an array of (priority, weight, url) structs into failover order.

    All three fields compare as strings, with null as the greatest value. Priority and url sort
    ascending and weight descending, which is why each sort key uses the other element's weight.
    """

    def build_sort_key(element: str, other: str) -> str:
        fields = (f"{element}.priority", f"{other}.weight", f"{element}.url")
        return f"struct({', '.join(f'{field} IS NULL, {field}' for field in fields)})"

    left_key = build_sort_key("a", "b")
    right_key = build_sort_key("b", "a")
    comparator = f"CASE WHEN {left_key} < {right_key} THEN -1 WHEN {left_key} > {right_key} THEN 1 ELSE 0 END"
    return f"array_sort({mirrors}, (a, b) -> {comparator})"
