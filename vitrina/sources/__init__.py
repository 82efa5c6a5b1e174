"""Source tables of the back-office extract: declared schemas and readers."""

from vitrina.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from vitrina.sources.reader import Sources, conform, read_source, read_source_jdbc

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "Sources", "conform", "read_source", "read_source_jdbc"]
