"""Table schemas, readers and versioned writes."""

from ledgerframe.sources.tables import SCHEMAS, TableSet, read_table
from ledgerframe.sources.versioned import VersionedTable

__all__ = ["SCHEMAS", "TableSet", "read_table", "VersionedTable"]
