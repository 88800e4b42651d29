"""Batch jobs. Each takes a session and a source of input tables, and returns a DataFrame."""
