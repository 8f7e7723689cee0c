"""Data sources and storage: extracts, tables and scratch space."""
