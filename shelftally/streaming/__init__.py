"""Structured Streaming jobs.

Each call processes the files that have arrived since the last call with the same ``output_dir``
and returns the cumulative result. An interrupted job resumes without losing or duplicating input.
"""
