"""Structured Streaming over landed readings batches."""
