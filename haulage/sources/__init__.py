"""Scans: one reader per format, file selection rules and object-store settings."""

from haulage.sources.files import (
    read_avro,
    read_csv,
    read_custom,
    read_format,
    read_json,
    read_orc,
    read_parquet,
    read_text,
)
from haulage.sources.selection import (
    InputNotFoundError,
    WrongExtensionError,
    read_dataset,
    read_partitioned,
    resolve_input,
)

__all__ = [
    "InputNotFoundError",
    "WrongExtensionError",
    "read_avro",
    "read_csv",
    "read_custom",
    "read_dataset",
    "read_format",
    "read_json",
    "read_orc",
    "read_parquet",
    "read_partitioned",
    "read_text",
    "resolve_input",
]
