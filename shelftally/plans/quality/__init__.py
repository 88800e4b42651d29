"""Detect data quality issues in the inputs, measure their impact and suggest fixes."""
