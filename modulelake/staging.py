"""Staged, unvalidated module data: the input to validation and consolidation.

Modules are identified by a column rather than held in separate DataFrames, so query plans do not
grow with the number of modules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from modulelake.functions.text import string_literal_list
from modulelake.layouts import Layout


@dataclass(frozen=True)
class RowTable:
    """The union of the raw rows of one or more layouts of the same module type.

    ``stacked`` has the source column, a lowercase ``table_name`` and each layout column as a string.
    """

    stacked: DataFrame
    layouts: tuple[Layout, ...]

    def __post_init__(self) -> None:
        if len({layout.mtype for layout in self.layouts}) != 1:
            raise ValueError("a row table holds the layouts of exactly one module type")

    @property
    def mtype(self) -> str:
        return self.layouts[0].mtype

    @property
    def rows(self) -> DataFrame:
        """The rows whose ``table_name`` matches one of the layouts."""
        tables_sql = string_literal_list(layout.table for layout in self.layouts)
        return self.stacked.filter(f"table_name IN ({tables_sql})")


@dataclass(frozen=True)
class Staging:
    """Raw rows together with the catalog of their tables and columns.

    ``catalog`` lists (source, table_name, column_name). Rows of an unlisted table are orphaned, and
    an unlisted column reads as null. The catalog may also have a ``read_error`` column, set for
    tables whose rows could not be read. ``source`` names the column that identifies the module.
    """

    catalog: DataFrame
    row_tables: tuple[RowTable, ...]
    layouts: tuple[Layout, ...]
    source: str = "module"

    def only(self, layouts: Sequence[Layout]) -> Staging:
        """Return a copy restricted to the given layouts."""
        if unknown := [layout.name for layout in layouts if layout not in self.layouts]:
            raise ValueError(f"no rows are staged for {', '.join(unknown)}")
        row_tables = tuple(
            RowTable(table.stacked, selected)
            for table in self.row_tables
            if (
                selected := tuple(
                    layout for layout in table.layouts if layout in layouts
                )
            )
        )
        return replace(self, row_tables=row_tables, layouts=tuple(layouts))

    def rows(self, layout: Layout) -> DataFrame:
        """Return all raw rows of one layout, including orphaned rows."""
        (table,) = self.only([layout]).row_tables
        return table.rows.select(self.source, *layout.columns)
