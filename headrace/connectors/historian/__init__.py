"""Plant historian connector for time series and their associated assets and events."""
