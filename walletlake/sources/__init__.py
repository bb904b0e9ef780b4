"""Reading deliveries and writing tables: CSV, Parquet, the catalog and JDBC."""
