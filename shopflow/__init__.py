"""shopflow: retail data cleaning and order analytics on Spark.

The package is organised by role:

* ``sources``   - readers for the raw shop feeds and for folders of CSV ledger parts.
* ``functions`` - column-level helpers (missing-value tokens, rounding, parsing).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (latest-version
  selection, data-quality rules, cleaning, profiling, sketches, stock posting).
* ``plans``     - complete jobs: each takes a SparkSession and the folder that
  holds the input tables and returns the result DataFrame.
* ``streaming`` - incremental jobs that keep results current as data arrives.
"""

__version__ = "0.1.0"
