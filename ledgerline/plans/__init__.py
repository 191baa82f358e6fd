"""Business reports.

Every report is a function ``report(tables, **parameters) -> DataFrame`` over
a :class:`ledgerline.sources.Tables`.  Column names and types are part of
each report's definition and are documented in its docstring.  Modules that
hold SQL constants keep them as an independent statement of the same
report, used by the test suite against DuckDB.
"""
