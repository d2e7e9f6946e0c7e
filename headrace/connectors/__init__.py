"""Connectors, one module per source type. Each module's ``TABLES`` maps raw responses to typed, keyed tables."""
