"""Operators: filters, catalog matching, audits, indicators and rankings."""
