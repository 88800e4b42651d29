"""Reconcile sales against the product catalog and the store registry, keeping unmatched rows."""
