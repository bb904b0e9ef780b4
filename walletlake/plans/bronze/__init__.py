"""Bronze: delivered CSV files, stored as text with their lineage."""
