"""Readers for non-table inputs: directories of files, zip archives and CSV files."""
