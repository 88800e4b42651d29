"""Text deduplication: near-duplicate documents, exact substrings and near-duplicate passages."""
