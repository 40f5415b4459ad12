"""Reports and jobs.

Each module holds report functions of DataFrames and parameters, and
``*_job(spark, data_dir)`` entry points that read the feeds of a data folder
and apply the standard parameters of the monthly close.  The ``.sql`` files
beside the modules restate each report in plain SQL; the tests run them in
DuckDB to cross-check the Spark results (``calendar_year_report_spark.sql`` is
the report itself, in Spark SQL).

* ``snapshot``        - customer snapshot, monthly backfill, metric mart
* ``latest``          - reports anchored at each key's latest period
* ``calendar_year``   - the calendar-year report (bags or sets)
* ``currency``        - currency-code balances, preview, volume by currency
* ``yoy``             - same-month comparisons
* ``transactions``    - incoming transaction volume, long and wide
* ``portfolio``       - per-period and per-customer series, sketches
* ``activity``        - trailing totals of activity measures
* ``audit``           - spot checks
* ``rollup``          - the draft customer roll-up
* ``catalog``         - product catalogue lookups
* ``account_metrics`` - row-level metrics under display labels
* ``monitoring``      - overdrafts, per-category balances, concentration
* ``feed``            - intake checks, de-duplication, exports, merges
* ``analytics``       - segmentation and credit-risk scoring
"""
