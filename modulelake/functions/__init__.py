"""Scalar expressions composed from Spark's built-in functions.

Each helper takes and returns Spark SQL expression strings, so the result can be used in
``selectExpr``, ``where``, ``spark.sql`` or a lambda body, and is evaluated in the JVM.
"""
