"""Exceptions for job failures that require operator action."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date


class DeliveryError(Exception):
    """Input files could not be loaded. None of their data was published, and they remain in the drop folder."""


class MissingInputError(DeliveryError):
    """A required type of input file was not delivered."""

    def __init__(self, kinds: Sequence[str], day: date | None):
        self.kinds = tuple(kinds)
        patterns = " or ".join(f"'{kind}*'" for kind in kinds)
        super().__init__(
            f"no file matching {patterns} was delivered"
            + (f" for {day}" if day else "")
        )


class MalformedLinesError(DeliveryError):
    """Transaction lines could not be parsed during a strict load."""

    def __init__(self, count: int, file_name: str, line_no: int, reason: str):
        self.count = count
        super().__init__(
            f"{count} malformed line(s); the first is line {line_no} of {file_name}: {reason}"
        )


class UnreadableWorkbookError(DeliveryError):
    """Workbooks that are part of a full snapshot can't be loaded, so the snapshot would be incomplete."""

    def __init__(self, errors: Mapping[str, str]):
        details = ", ".join(
            f"{file_name} ({error})" for file_name, error in sorted(errors.items())
        )
        super().__init__(f"these workbooks can't be loaded: {details}")


class SkippedFileError(DeliveryError):
    """No lines were read from non-empty files, e.g. because Spark skips files named as in-progress uploads."""

    def __init__(self, file_names: Iterable[str]):
        super().__init__(f"no line could be read from {', '.join(sorted(file_names))}")


class UnsupportedFileNameError(DeliveryError):
    """A file name contains a colon, so Hadoop can't match the stream's glob pattern in that folder."""

    def __init__(self, paths: Iterable[str]):
        joined_paths = ", ".join(sorted(paths))
        super().__init__(
            f"a stream can't watch names with a colon; rename {joined_paths}, or run a batch load first"
        )


class ChangedFileError(DeliveryError):
    """Previously loaded files were redelivered with the same name and date but different content."""

    def __init__(self, file_names: Iterable[str]):
        joined_names = ", ".join(sorted(file_names))
        super().__init__(
            f"{joined_names} changed since being loaded; send what is new under another name"
        )


class ValueTooLongError(DeliveryError):
    """A string exceeded its warehouse column's maximum length during a strict load."""

    def __init__(self, table: str, column: str):
        super().__init__(f"{table} has a value that is too long for {column}")


class ConcurrentPublishError(Exception):
    """Another run published the same tables first. This run changed nothing and is safe to retry."""


class LostCheckpointError(Exception):
    """A stream's checkpoint state was lost. The stream fails because resuming would skip or duplicate rows."""
