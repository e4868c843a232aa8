"""Table schemas and readers."""
from cepage.sources.tables import read_table, table_path, TABLE_SCHEMAS

__all__ = ["read_table", "table_path", "TABLE_SCHEMAS"]
