"""Readers of the raw tables and of the original file formats (matrix
workbooks, zipped indicator tables, survey CSV files), and table sinks."""
