"""Shared test utilities: synthetic data, reference implementations and assertion helpers."""
