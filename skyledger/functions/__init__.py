"""Spark SQL expression builders.

Each function takes SQL expression strings, usually column names, and returns an expression string for
use in ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. These expressions all run inside the JVM.
"""
