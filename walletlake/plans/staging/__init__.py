"""Staging: full copies of the silver tables for SQL users, in Spark's catalog or a relational database."""
