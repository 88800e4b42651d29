"""Shared corpus utilities: row keys, materialized tables, packed shuffles and array helpers."""
