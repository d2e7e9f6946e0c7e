"""Aggregate reports over loaded data."""
