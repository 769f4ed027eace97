"""Readers for job inputs: workbooks, CSV files and Parquet tables."""
