"""Exceptions raised by the library. All of them derive from :class:`RowgraftError`."""

from collections.abc import Mapping, Sequence


class RowgraftError(Exception):
    """Base class for all exceptions raised explicitly by the library."""


class ConfigurationError(RowgraftError, ValueError):
    """A source, crosswalk, time window or run has an invalid configuration."""


class UnreachableKeyError(ConfigurationError):
    """A source needs a join key that is not in the dataset and cannot be derived via a crosswalk."""


class InputError(RowgraftError):
    """An input does not exist, is missing a required column or has invalid headers."""


class OutputError(RowgraftError):
    """An output cannot be written without overwriting or corrupting existing data."""


class MissingKeyError(RowgraftError):
    """A strict run found records with a missing value in a key column."""

    def __init__(
        self,
        counts: Mapping[str, int],
        keys_by_source: Mapping[str, Sequence[str]] | None = None,
    ):
        self.counts = dict(counts)
        details = []
        for key, row_count in self.counts.items():
            sources = [
                name for name, keys in (keys_by_source or {}).items() if key in keys
            ]
            needed_by = f", needed by {', '.join(sources)}" if sources else ""
            details.append(f"{key} ({row_count}{needed_by})")
        super().__init__(
            f"Records lack a value in these key columns: {'; '.join(details)}"
        )


class DuplicateKeyError(RowgraftError):
    """A requested key matches multiple source rows, so the join would duplicate records."""

    def __init__(self, source: str, columns: Sequence[str], examples: Sequence[tuple]):
        self.source = source
        self.examples = list(examples)
        formatted_keys = "; ".join(", ".join(map(str, key)) for key in self.examples)
        super().__init__(
            f"{source!r} has several rows for requested keys ({', '.join(columns)}), "
            f"among them: {formatted_keys}"
        )


class LookupSizeError(RowgraftError):
    """A source lookup returned more rows than were requested."""

    def __init__(self, source: str, requested_rows: int, returned_rows: int):
        self.source = source
        self.requested_rows = requested_rows
        self.returned_rows = returned_rows
        super().__init__(
            f"{source!r} returned {returned_rows} rows for {requested_rows} requested"
        )
