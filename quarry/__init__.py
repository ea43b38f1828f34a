"""quarry: table and stream utilities for everyday data work on Spark.

The package is organised by what a module provides:

* ``quarry.sources``   - readers with declared schemas and table writers.
* ``quarry.functions`` - column expressions (text normalisation, JSON, SQL text).
* ``quarry.operators`` - reusable DataFrame operators (dedup, diff, CDC merge,
  gaps and islands, hierarchies, connected components, ordered scans, ...).
* ``quarry.plans``     - batch jobs over the enterprise and sales tables.
* ``quarry.streaming`` - Structured Streaming jobs over landing folders.

Every job is expressed with the DataFrame API so that Catalyst plans it; Python
runs inside tasks only where no built-in function exists.
"""

__version__ = "0.1.0"
