"""Column expressions shared by the batch and streaming operators.

The functions take column names and build Spark SQL expressions, which Spark parses in a single call.
"""
