"""Readers and writers: declared input tables, workbooks, CSV files and stored results."""
