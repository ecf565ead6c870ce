"""Consolidate many small SQLite databases with schema drift into a few clean tables on Spark.

``sources`` reads inputs, ``functions`` provides scalar expressions, ``operators`` provides
DataFrame transformations, and ``plans`` and ``streaming`` compose them into jobs.
"""

from modulelake.layouts import Field, Layout
from modulelake.session import build_session
from modulelake.staging import RowTable, Staging
from modulelake.store import Store

__all__ = ["Field", "Layout", "RowTable", "Staging", "Store", "build_session"]
