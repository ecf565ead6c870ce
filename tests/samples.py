"""Small handwritten sample modules and registry documents. All content and corruption is synthetic."""

import json
from datetime import UTC, datetime, timedelta

from tests.support import make_database

INFO = ("name TEXT, value TEXT", [("description", "Sample A"), ("language", "en")])
BOOKS = (
    "book_number NUMERIC, book_color TEXT, short_name TEXT, long_name TEXT",
    [(10, "#ccccff", "One", "Book One"), (20, "#ccccff", "Two", "Book Two")],
)
VERSES = (
    "book_number NUMERIC, chapter NUMERIC, verse NUMERIC, text TEXT",
    [(10, 1, 1, "alpha"), (10, 1, 2, "beta"), (20, 1, 1, None)],
)
OPTIONAL_TABLES = {
    "books_all": (
        "book_number, book_color, short_name, title, long_name, is_present, sorting_order",
        [(10, "#ccccff", "One", "First", "A Much Longer Book Name", 1, 1)],
    ),
    "introductions": ("book_number, introduction", [(10, "intro")]),
    "stories": (
        "book_number, chapter, verse, order_if_several, title",
        [(10, 1, 1, 0, "Opening"), (10, 1, 1, 1, "Second heading")],
    ),
    "morphology_indications": (
        "indication, applicable_to, language, meaning",
        [("N", "word", "en", "noun")],
    ),
}


def make_translation(
    *statements: str, full: bool = False, encoding: str = "UTF-8"
) -> bytes:
    """Build a valid translation database with three verses, then apply the given SQL statements."""
    tables = {"info": INFO, "books": BOOKS, "verses": VERSES} | (
        OPTIONAL_TABLES if full else {}
    )
    return make_database(tables, *statements, encoding=encoding)


def edition(first_verse: str) -> bytes:
    return make_translation(f"UPDATE verses SET text = '{first_verse}' WHERE rowid = 1")


def with_wal_mode(content: bytes) -> bytes:
    return content[:18] + b"\x02\x02" + content[20:]


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)


def make_registry_document(
    version: int, *names: str, roots=("https://a.example", "https://b.example")
) -> str:
    """Build a registry JSON document in which every entry lists all hosts, in ``roots`` order."""
    hosts = [
        {"alias": f"h{priority}", "path": f"{root}/%s.zip", "priority": priority}
        for priority, root in enumerate(roots)
    ]
    downloads = [
        {
            "abr": name,
            "fil": name,
            "url": [f"{{{host['alias']}}}{name}" for host in hosts],
        }
        for name in names
    ]
    return json.dumps({"version": version, "hosts": hosts, "downloads": downloads})
