"""Inputs: declared schemas, imported sheet tables and raw workbooks."""
