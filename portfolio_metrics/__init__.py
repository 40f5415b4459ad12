"""Customer-level portfolio metrics for commercial banking, built on Spark DataFrames.

Sub-packages:

* ``functions`` - Column expressions: strict period dates, currency conversion,
  change ratios, product lists, key cleaning.
* ``sources``   - feed readers (stored and declared schemas) and report writers.
* ``operators`` - DataFrame building blocks: period windows, latest rows,
  NULL-safe joins, skew-safe running totals, feed-quality checks.
* ``plans``     - the reports and jobs, each a function of DataFrames plus a
  ``*_job(spark, data_dir)`` entry point.
* ``streaming`` - incremental intake of the snapshot and transaction feeds.
"""

__version__ = "0.1.0"
