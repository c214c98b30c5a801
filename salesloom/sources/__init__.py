"""Readers and writers for the warehouse folder, CSV and JSON extracts, workbooks and databases."""
