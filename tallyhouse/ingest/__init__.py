"""Data ingestion: the initial load of the raw tables and validation of subsequent deliveries."""
