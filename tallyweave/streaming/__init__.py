"""Counts and joins over Structured Streaming sources."""
