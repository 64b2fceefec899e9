"""Parse input file names, which encode the file kind as a prefix and the business date as DDMMYYYY."""

import re
from datetime import date
from fnmatch import fnmatchcase

TRANSACTIONS = "transactions"
BLACKLIST = "passport_blacklist"
TERMINALS = "terminals"
KINDS = (TRANSACTIONS, BLACKLIST, TERMINALS)

ARCHIVE_SUFFIX = ".backup"
DAY_FOLDER_GLOB = "????-??-??"

_FILE_DATE_PATTERN = r"_([0-9]{8})(?![0-9])"


def get_file_kind(file_name: str) -> str | None:
    """Return the file kind by case-sensitive prefix match, or None if unrecognized."""
    return next((kind for kind in KINDS if file_name.startswith(kind)), None)


def parse_file_date(file_name: str) -> date | None:
    """Parse the date from a name such as `terminals_28032024_001.xlsx`, or return None if missing or invalid."""
    match = re.search(_FILE_DATE_PATTERN, file_name)
    try:
        return (
            date(int(match[1][4:]), int(match[1][2:4]), int(match[1][:2]))
            if match
            else None
        )
    except ValueError:
        return None


def folder_date(folder_name: str) -> date | None:
    """Parse a subfolder name such as `2024-03-28`, or return None if it isn't a valid date in that format."""
    try:
        return (
            date.fromisoformat(folder_name)
            if fnmatchcase(folder_name, DAY_FOLDER_GLOB)
            else None
        )
    except ValueError:
        return None
