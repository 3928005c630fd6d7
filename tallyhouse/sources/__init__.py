"""Readers for source tables, raw folders, CSV files, workbooks and seed data."""
