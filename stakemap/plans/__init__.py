"""Batch jobs. Each combines operators and publishes its tables under an output folder."""
