"""Readers and writers with declared schemas."""

from quarry.sources.tables import csv_scan, csv_sink, jdbc_scan, json_scan, load_table, table_path

__all__ = ["csv_scan", "csv_sink", "jdbc_scan", "json_scan", "load_table", "table_path"]
