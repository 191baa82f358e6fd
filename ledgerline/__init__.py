"""Spark analytics for a wholesale trader's sales and purchasing data.

The package is organised by role:

* ``sources``   - declared table schemas, strict loading, the typed-table load job.
* ``functions`` - column expressions for calendar, text and money rules.
* ``operators`` - reusable DataFrame building blocks (de-duplication, ranking
  modes, scalable running totals and positions, reshaping, sketches).
* ``plans``     - the business reports, each a function of loaded tables.
* ``streaming`` - incremental, restartable versions of the monthly and
  per-customer aggregates.
* ``jobs``      - one entry point per report taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
