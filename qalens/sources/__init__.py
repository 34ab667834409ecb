"""Readers and writers: Parquet tables, CSV with byte-order mark, spreadsheet workbooks."""
