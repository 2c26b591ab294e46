"""Travel feed: loads trip CSV files into an SCD2 history and a per-person latest-state table."""
