"""Incremental jobs over arriving records and workbook files."""
