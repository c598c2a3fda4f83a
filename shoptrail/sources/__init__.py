"""Readers and schemas for the input tables: Parquet, the catalog, JSON Lines and databases."""
