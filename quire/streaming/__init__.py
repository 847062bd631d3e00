"""Structured Streaming jobs that keep the catalogue current as submissions arrive."""
