"""Structured Streaming jobs over the run log and arriving person records."""
