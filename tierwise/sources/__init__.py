"""Source tables: declared schemas, readers and the idempotent ledger loads."""

from tierwise.sources.schemas import SCHEMAS
from tierwise.sources.tables import read_source

__all__ = ["SCHEMAS", "read_source"]
