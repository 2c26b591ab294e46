"""Incremental loading and change history for CSV and JSON feeds on Apache Spark."""
