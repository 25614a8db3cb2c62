"""Data I/O: input schemas, CSV files, table storage and keyed tables that support upserts."""
