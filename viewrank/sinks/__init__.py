"""Writers for job outputs: tables, keyed records and partition-level merges."""
