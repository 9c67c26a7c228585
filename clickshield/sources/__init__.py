"""Readers and writers: stored tables, CSV files, uploaded files and sinks."""
