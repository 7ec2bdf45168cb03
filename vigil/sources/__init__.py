"""Sources and sinks: named tables, ingestion, constraint checks and dataset files."""

from vigil.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
