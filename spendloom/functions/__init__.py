"""Spark SQL expression builders and small DataFrame helpers."""
