"""Data quality profiling of raw files before cleaning."""
