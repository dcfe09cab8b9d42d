"""Structured Streaming jobs over the ledgers and the request log."""
