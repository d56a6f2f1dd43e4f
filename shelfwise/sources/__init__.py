"""Readers and writers: declared schemas, raw table scans, CSV parsing and sinks."""
