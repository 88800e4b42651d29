"""Corpus tokenization: token counts, and token ids in indexed binary shards."""
