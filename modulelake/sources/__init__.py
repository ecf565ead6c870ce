"""Data sources: Parquet tables, directories, mirrors, ZIP archives and SQLite files.

This is the only package that reads file contents in Python, and it only decodes them. All business
rules for those contents are Spark expressions in ``operators``.
"""
