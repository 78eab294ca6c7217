"""martforge: relational analytics and warehouse upkeep as Spark DataFrame jobs.

The library is a set of plain functions from DataFrames (or a folder of Parquet
tables) to DataFrames.  Every job is declared with the DataFrame API so that
Catalyst prunes columns, pushes filters into the Parquet scan and chooses join
strategies; Python runs only on the Spark driver to build plans.

Sub-packages:

* ``sources``   -- reading tables, parsing landed text files, publishing stored tables
* ``functions`` -- column expressions with exact semantics (title case, exact
  division and rounding, array tests, great-circle distance, age bands)
* ``operators`` -- reusable relational building blocks: skew-safe ordered scans,
  table changes, data-quality checks, null-aware anti-joins
* ``plans``     -- the analyses and maintenance jobs, grouped by domain
* ``streaming`` -- Structured Streaming versions of the history and mart jobs
"""

__version__ = "0.1.0"
