"""Readers and writers: project tables, JSON scans, atomic sinks."""
