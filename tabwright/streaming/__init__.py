"""Structured Streaming jobs that keep predictions, monitors and models up to date."""
