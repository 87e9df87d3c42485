"""Structured Streaming jobs over file streams of captured pages."""
