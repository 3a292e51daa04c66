"""Batch jobs: each takes input and output paths, composes operators and returns a report."""
