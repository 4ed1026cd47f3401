"""Input readers with explicit schemas, table storage and catalog registration."""
