"""Readers and writers for topic tables, streams and result tables."""
