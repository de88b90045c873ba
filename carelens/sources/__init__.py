"""Readers and writers: Parquet exports, workbook folders and CSV reports."""
