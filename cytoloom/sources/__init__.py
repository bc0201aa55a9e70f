"""Readers and writers for raw text files, archive tables, reports and versioned tables."""
