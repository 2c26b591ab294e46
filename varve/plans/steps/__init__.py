"""Individual pipeline steps, each runnable as a standalone job to inspect its output."""
