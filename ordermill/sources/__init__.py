"""Readers: stored order tables, JSON document files, landed raw files, events."""
