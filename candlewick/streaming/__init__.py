"""Incremental loads over landed files as a stream."""
