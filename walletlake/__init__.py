"""A mobile-money data warehouse on Spark, from raw CSV files to a validated star schema."""

__version__ = "0.1.0"
