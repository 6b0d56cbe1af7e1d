"""Structured Streaming jobs over the results feed and versioned user records."""
