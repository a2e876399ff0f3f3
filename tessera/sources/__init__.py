"""Readers and writers: project tables, parsed logs and dumps, files and sinks."""
