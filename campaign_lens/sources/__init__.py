"""Table contracts, typed scans and keyed sinks."""

from campaign_lens.sources.contracts import CONTRACTS, RAW_TABLES, TableContract
from campaign_lens.sources.scan import load_table, load_tables, typed_scan

__all__ = ["CONTRACTS", "RAW_TABLES", "TableContract", "load_table", "load_tables", "typed_scan"]
