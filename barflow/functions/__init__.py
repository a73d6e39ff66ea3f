"""Column expressions shared by the operators: text, JSON, time and bar typing rules.

Every function returns a ``pyspark.sql.Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation and applies to batch and stream alike.
"""
