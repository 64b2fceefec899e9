"""String expressions that follow the conventions of the bank's systems."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, length, rtrim, substring, when


def full_name() -> Column:
    """Concatenate a client's last name, first name and patronymic; null if any of them is null."""
    return expr("concat(last_name, ' ', first_name, ' ', patronymic)")


def strip_card_padding(card_num: str) -> Column:
    """Drop the last character unconditionally: the source system appends one padding character to every card number."""
    return expr(f"left({card_num}, length({card_num}) - 1)")


def extract_digits(text: str) -> Column:
    """Remove all characters except the digits 0-9; null if none remain."""
    return expr(f"nullif(regexp_replace({text}, '[^0-9]+', ''), '')")


def stored_length(text: Column) -> Column:
    """Return the length for column width checks, excluding trailing spaces because they are silently truncated."""
    return length(rtrim(text))


def overlong_column(widths: Mapping[str, int]) -> Column:
    """Return the name of the first column whose value exceeds its width, or null."""
    return coalesce(
        *(
            when(stored_length(col(name)) > width, name)
            for name, width in widths.items()
        )
    )


def trim_to_widths(widths: Mapping[str, int]) -> dict[str, Column]:
    """Truncate each column to its width. Intended for rows with no `overlong_column`, which lose only spaces."""
    return {name: substring(name, 1, width) for name, width in widths.items()}
