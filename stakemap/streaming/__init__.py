"""Structured Streaming jobs. Results are independent of batching, late arrival and restarts."""
