"""Building blocks for running the loads as restartable Structured Streaming queries."""
