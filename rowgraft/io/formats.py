"""File formats for datasets and outputs."""

import codecs
from dataclasses import dataclass
from typing import ClassVar

from rowgraft.errors import ConfigurationError

# Maps Python's canonical codec names to Spark's charset names where they differ.
SPARK_CHARSETS = {
    "ascii": "us-ascii",
    "iso8859-1": "iso-8859-1",
    "utf-16-be": "utf-16be",
    "utf-16-le": "utf-16le",
}


@dataclass(frozen=True)
class Parquet:
    """Parquet format with Spark's default options."""

    name: ClassVar[str] = "parquet"

    def read_options(self) -> dict:
        """Return the options for a batch or streaming reader."""
        return {}

    def write_options(self) -> dict:
        """Return the options for a writer."""
        return {}


@dataclass(frozen=True)
class Csv:
    """RFC 4180 CSV with a header row.

    Quotes are escaped by doubling, backslashes are literal, and empty strings are read as null.
    Leading and trailing whitespace and line breaks in values are preserved. A row that does not
    match the schema raises an error.

    ``multiline`` specifies whether values may contain line breaks. If ``None``, files are scanned
    for them first. If ``False``, files are read once and can always be split across tasks.
    """

    name: ClassVar[str] = "csv"

    separator: str = ","
    encoding: str = "utf-8"
    multiline: bool | None = None

    def __post_init__(self):
        if len(self.separator) != 1:
            raise ConfigurationError(
                f"The separator {self.separator!r} is not one character"
            )

    @property
    def charset(self) -> str:
        """The name that Spark accepts for the encoding."""
        canonical_name = codecs.lookup(self.encoding).name
        return SPARK_CHARSETS.get(canonical_name, canonical_name)

    def field_options(self) -> dict:
        """Return the options that control how a record is split into fields."""
        return {"sep": self.separator, "escape": '"', "charToEscapeQuoteEscaping": '"'}

    def read_options(self) -> dict:
        """Return the options for a batch or streaming reader."""
        allow_multiline = self.multiline is not False
        return {
            **self._file_options(),
            "multiLine": allow_multiline,
            "mode": "FAILFAST",
        }

    def write_options(self) -> dict:
        """Return the options for a writer."""
        return {
            **self._file_options(),
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        }

    def _file_options(self) -> dict:
        return {**self.field_options(), "header": True, "encoding": self.charset}


FileFormat = Parquet | Csv

PARQUET = Parquet()
CSV = Csv()
