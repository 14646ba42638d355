"""Readers and writers: hourly archive files, NDJSON exports, snapshots and the warehouse."""
