"""Structured Streaming and incremental jobs over landed raw line files."""
