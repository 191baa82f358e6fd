"""Incremental, restartable aggregates over append-only streams of table rows.

Streams read Parquet files as they arrive, count each row id once however
often or late it comes (Spark's streaming de-duplication state, kept in the
checkpoint), join the static tables they need, and upsert changed result
rows into a table through :mod:`ledgerline.streaming.sinks`.  A stopped
stream resumes from its checkpoint without losing or double-counting rows.
"""
