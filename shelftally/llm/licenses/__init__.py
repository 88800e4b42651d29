"""Finding licence texts and notices, with SQL functions only."""
