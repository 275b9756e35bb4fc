"""quarry: analytics jobs on Spark.

The package turns raw warehouse tables, listings, reviews, country panels,
sensor files and an academy register into reports, tests and models.  Every
job takes and returns Spark DataFrames, so the same code runs on a laptop and
on a cluster; nothing passes through the driver except small fitted
parameters.

Layout:
  sources/    declared schemas, table readers, file and table writers
  functions/  scalar column expressions and SQL functions
  operators/  reusable DataFrame operators (relational, windows, statistics,
              profiling, text, vectors, models)
  plans/      the jobs themselves, one module per subject area
  streaming/  incremental file ingestion
"""

__version__ = "0.1.0"
