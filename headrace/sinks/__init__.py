"""Sinks for load output: Parquet tables and the files associated with their rows."""
