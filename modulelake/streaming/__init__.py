"""Structured Streaming versions of the batch checks.

Each ``start_*_stream`` function takes a streaming DataFrame and incrementally updates tables in a
store. Each ``stream_*`` job runs one of them on a table from a data directory, waits until all
available input is processed, and returns the result.
"""
