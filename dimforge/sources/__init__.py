"""Sources and sinks: declared schemas, the source snapshot and landed extracts."""

from dimforge.sources.tables import SourceTables

__all__ = ["SourceTables"]
