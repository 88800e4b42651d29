"""Sales insights: activation gaps, retention, baskets, prices, and product and chain groups."""
