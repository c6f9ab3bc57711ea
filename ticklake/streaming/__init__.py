"""Structured Streaming jobs: landing folder to bronze, bronze to silver."""
