"""Raw data ingestion: fetching from paginated APIs, reading landed data, and extracting records."""
