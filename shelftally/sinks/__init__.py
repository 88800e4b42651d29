"""Outputs: published tables, versioned tables and workbooks."""
