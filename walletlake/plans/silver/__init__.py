"""Silver: typed, deduplicated and validated records, with the rejected ones kept in quarantine."""
