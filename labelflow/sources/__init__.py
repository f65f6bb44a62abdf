"""Readers and writers for input tables, CSV files, the catalog and versioned directories."""
