"""The supported dataset formats and how each maps onto a Spark data source."""

from __future__ import annotations

from dataclasses import dataclass

# Spark ships Avro as a built-in module whose short name is not always registered;
# the fully qualified class name always resolves.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# The token written for a null value in the custom delimited format.
NULL_TOKEN = "\\N"

# Separator between values in the custom delimited format.
CUSTOM_SEPARATOR = "|"


@dataclass(frozen=True)
class Format:
    name: str          # the user-facing name, as accepted in requests
    extension: str     # file suffix matched when selecting files ("" = any)
    source: str        # Spark data source used to read and write

    @property
    def is_custom(self) -> bool:
        return self.name == "custom"


# User format name -> (file extension, Spark data source). Names are case-insensitive.
FORMATS: dict[str, Format] = {
    "csv": Format("csv", "csv", "csv"),
    "json": Format("json", "json", "json"),
    "parquet": Format("parquet", "parquet", "parquet"),
    "text": Format("text", "txt", "text"),
    "avro": Format("avro", "avro", AVRO_SOURCE),
    "orc": Format("orc", "orc", "orc"),
    "custom": Format("custom", "", "text"),
}

FORMAT_NAMES = tuple(FORMATS)


class UnknownFormatError(ValueError):
    """Raised for a format name outside FORMATS."""


def get_format(name: str | None) -> Format:
    """Return the Format for a user-given name; case is ignored, blanks are not."""
    key = name.lower() if isinstance(name, str) else None
    if key not in FORMATS:
        raise UnknownFormatError(
            f"unknown format {name!r}; expected one of {', '.join(FORMAT_NAMES)}")
    return FORMATS[key]
