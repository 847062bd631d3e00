"""Readers and writers: input tables, original CSV exports and snapshots."""
