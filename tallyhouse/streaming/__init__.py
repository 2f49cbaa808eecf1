"""Incrementally update tables from incoming files with Structured Streaming."""
