"""Table sources: declared schemas, Parquet readers and other connectors."""

from examhall.sources.schemas import PRIMARY_KEYS, SCHEMAS
from examhall.sources.tables import Tables, read_table

__all__ = ["PRIMARY_KEYS", "SCHEMAS", "Tables", "read_table"]
