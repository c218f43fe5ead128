"""Readers and writers: stored tables, envelope topics, JSON archives and sinks."""
