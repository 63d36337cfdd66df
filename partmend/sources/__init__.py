"""Readers: tables in a folder, day-partition folders, raw write batches."""
