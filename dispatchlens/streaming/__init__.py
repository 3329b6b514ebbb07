"""Structured Streaming jobs over outcomes and the attempt log."""
