"""N-gram language model training and document scoring."""
