"""Scalar column expressions: strings, dates, numbers and SQL functions.

Every function returns a built-in Spark ``Column`` expression, so it runs in
the JVM inside whole-stage code generation; none is a Python UDF.
"""
