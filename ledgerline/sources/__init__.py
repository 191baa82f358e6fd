"""Table schemas and loading."""

from ledgerline.sources.tables import SCHEMAS, TABLE_NAMES, Tables, load_tables

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_tables"]
