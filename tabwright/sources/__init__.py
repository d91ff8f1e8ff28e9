"""Readers and writers for tables, raw CSV files and saved models."""
