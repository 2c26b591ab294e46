"""The posts feed: JSON ingestion from a REST API, SCD Type 2 history, and history lookups."""
