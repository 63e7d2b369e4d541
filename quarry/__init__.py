"""quarry: batch, streaming and machine-learning data jobs expressed as Spark DataFrame plans.

Subpackages:

* ``functions`` - column expressions (tokenising, hashing, URL and date helpers).
* ``sources``   - readers that turn raw text, CSV, JSON and fixed-width files into typed
  DataFrames, and writers for text and tables.
* ``operators`` - reusable DataFrame operators: aggregation, ranking, statistics, lookups,
  graph ranking, recommendation and model training.
* ``plans``     - complete jobs over named tables, each a function ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs over line streams.
"""

__version__ = "0.1.0"
