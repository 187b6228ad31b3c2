"""Scans and sinks: the project's tables, wide CSV files and the stored long panel."""
