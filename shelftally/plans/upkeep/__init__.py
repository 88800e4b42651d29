"""Incrementally update stored tables from corrected exports and new registry editions."""
