"""Ingest the regional offices' raw workbooks into validated, typed and reconciled tables."""
