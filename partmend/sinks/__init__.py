"""Writers: partition maintenance on catalog tables, clone folders, bulk NDJSON."""
