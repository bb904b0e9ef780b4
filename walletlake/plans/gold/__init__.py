"""Gold layer: customer history, the star schema and their data tests."""
