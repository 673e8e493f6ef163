"""Readers and writers for Spark's built-in file formats."""

from stepwise.sources.readers import (
    CSV_READ_OPTIONS,
    format_from_path,
    path_extension,
    read_source,
    read_table,
)
from stepwise.sources.writers import CSV_WRITE_OPTIONS, export_single_file, write_table

__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_WRITE_OPTIONS",
    "export_single_file",
    "format_from_path",
    "path_extension",
    "read_source",
    "read_table",
    "write_table",
]
