"""Jobs over the input tables, one module per subject area.

Every public job takes a SparkSession and the folder holding the input
tables (or ready DataFrames) and returns a lazy DataFrame.
"""
