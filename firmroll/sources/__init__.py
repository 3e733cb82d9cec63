"""Readers and writers for Parquet, CSV, JDBC, dictionary files and versioned outputs."""
