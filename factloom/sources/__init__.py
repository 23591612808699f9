"""Reading raw landing tables and storing facts."""

from factloom.sources.raw import RAW_SCHEMAS, read_raw
from factloom.sources.store import FactStore

__all__ = ["RAW_SCHEMAS", "read_raw", "FactStore"]
