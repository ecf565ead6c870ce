"""Expected schemas of the tables in a module.

One declaration per table drives scanning, validation, profiling and consolidation. The fifteen
presets below cover translations and dictionaries; every operator also accepts custom layouts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

FIELD_TYPES = ("string", "int", "bigint", "boolean")

# Metadata columns that operators add alongside a layout's columns.
RESERVED_NAMES = ("module", "abr", "mtype", "table_name", "tables", "columns")

# Module types recognized in file names.
MODULE_TYPES = (
    "bible",
    "dictionary",
    "commentaries",
    "plan",
    "devotions",
    "crossreferences",
    "subheadings",
)


def _validate_identifier(name: str) -> None:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a lower-case identifier")


@dataclass(frozen=True)
class Field:
    """An expected column. An optional column that is missing from a table is read as null."""

    name: str
    type: str = "string"
    required: bool = True

    def __post_init__(self) -> None:
        _validate_identifier(self.name)
        if self.name in RESERVED_NAMES:
            raise ValueError(f"{self.name} is reserved")
        if self.type not in FIELD_TYPES:
            raise ValueError(f"the type of {self.name} must be one of {FIELD_TYPES}")

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class Layout:
    """The expected schema of one table in a module type.

    A module missing a ``required`` table is invalid. A duplicate ``key`` invalidates the whole
    module if ``strict_key`` is set; otherwise it affects only this table.
    """

    mtype: str
    table: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    required: bool = False
    strict_key: bool = True

    def __post_init__(self) -> None:
        _validate_identifier(self.mtype)
        _validate_identifier(self.table)
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"{self.name} declares a column twice")
        if not set(self.key) <= set(self.columns):
            raise ValueError(
                f"the key of {self.name} names a column that is not declared"
            )

    @property
    def name(self) -> str:
        """The name under which the consolidated table is published."""
        return f"{self.mtype}.{self.table}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_fields(self) -> list[Field]:
        return [self.fields[self.columns.index(name)] for name in self.key]


BIBLE_INFO = Layout(
    "bible", "info", (Field("name"), Field("value")), key=("name",), required=True
)
BOOKS = Layout(
    "bible",
    "books",
    (
        Field("book_number", "int"),
        Field("book_color"),
        Field("short_name"),
        Field("long_name"),
        Field("sorting_order", "int", required=False),
    ),
    key=("book_number",),
    required=True,
)
BOOKS_ALL = Layout(
    "bible",
    "books_all",
    (
        Field("book_number", "int"),
        Field("book_color"),
        Field("short_name"),
        Field("title", required=False),
        Field("long_name"),
        Field("is_present", "int"),
        Field("sorting_order", "int", required=False),
    ),
    key=("book_number",),
)
VERSES = Layout(
    "bible",
    "verses",
    (
        Field("book_number", "int"),
        Field("chapter", "int"),
        Field("verse", "int"),
        Field("text"),
    ),
    key=("book_number", "chapter", "verse"),
    required=True,
)
INTRODUCTIONS = Layout(
    "bible",
    "introductions",
    (Field("book_number", "int"), Field("introduction")),
    key=("book_number",),
    strict_key=False,
)
STORIES = Layout(
    "bible",
    "stories",
    (
        Field("book_number", "int"),
        Field("chapter", "int"),
        Field("verse", "int"),
        Field("order_if_several", "int", required=False),
        Field("title", required=False),
    ),
    key=("book_number", "chapter", "verse", "order_if_several"),
    strict_key=False,
)
BIBLE_MORPHOLOGY = Layout(
    "bible",
    "morphology_indications",
    (Field("indication"), Field("applicable_to"), Field("language"), Field("meaning")),
    key=("indication", "applicable_to", "language"),
    strict_key=False,
)

DICTIONARY_INFO = Layout(
    "dictionary", "info", (Field("name"), Field("value")), key=("name",)
)
CONTENT_FRAGMENTS = Layout(
    "dictionary", "content_fragments", (Field("id"), Field("fragment")), key=("id",)
)
ENTRIES = Layout(
    "dictionary",
    "dictionary",
    (
        Field("topic"),
        Field("definition"),
        Field("short_definition", required=False),
        Field("lexeme", required=False),
        Field("transliteration", required=False),
        Field("pronunciation", required=False),
    ),
    key=("topic",),
)
DICTIONARY_MORPHOLOGY = Layout(
    "dictionary",
    "morphology_indications",
    (Field("indication"), Field("applicable_to"), Field("meaning")),
    key=("indication", "applicable_to"),
)
MORPHOLOGY_TOPICS = Layout(
    "dictionary",
    "morphology_topics",
    (Field("indication"), Field("topic")),
    key=("indication", "topic"),
)
COGNATES = Layout(
    "dictionary",
    "cognate_strong_numbers",
    (Field("group_id", "int"), Field("strong_number")),
    key=("group_id", "strong_number"),
)
WORDS = Layout(
    "dictionary",
    "words",
    (
        Field("variation"),
        Field("standard_form"),
        Field("book_number", "int", required=False),
        Field("chapter_number", "int", required=False),
        Field("verse_number", "int", required=False),
    ),
)
WORDS_PROCESSING = Layout(
    "dictionary",
    "words_processing",
    (Field("type"), Field("input"), Field("output")),
    key=("type", "input"),
)

# Validation errors are reported in the order of these tuples.
BIBLE_LAYOUTS = (
    BIBLE_INFO,
    BOOKS,
    BOOKS_ALL,
    VERSES,
    INTRODUCTIONS,
    STORIES,
    BIBLE_MORPHOLOGY,
)
DICTIONARY_LAYOUTS = (
    DICTIONARY_INFO,
    CONTENT_FRAGMENTS,
    ENTRIES,
    DICTIONARY_MORPHOLOGY,
    MORPHOLOGY_TOPICS,
    COGNATES,
    WORDS,
    WORDS_PROCESSING,
)
ALL_LAYOUTS = BIBLE_LAYOUTS + DICTIONARY_LAYOUTS

# Tables published by an import, in publication order.
IMPORTED_LAYOUTS = (BIBLE_INFO, BOOKS, BOOKS_ALL, VERSES, STORIES, BIBLE_MORPHOLOGY)
