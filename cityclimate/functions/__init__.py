"""Column expressions composed from Spark's built-in functions.

Each function takes a column name, or any Spark SQL expression, and returns a ``Column``.
"""
