"""Prepare text for training language models: extract, filter, deduplicate, format and pack it.

Operators take DataFrames with a ``text`` column, plus a ``doc_id`` if they compare documents.
Those that return their input rows preserve all other columns; an output column overwrites an
input column of the same name. ``queries`` applies each operator to the tables in a data directory.
Nothing else in the library depends on this package.
"""
