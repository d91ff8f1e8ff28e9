"""Shared utilities for corpus operators: tokenisation, compressed shuffles, joins and file I/O."""
