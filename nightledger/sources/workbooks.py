"""Read blacklist and terminal workbooks, parsing files in parallel tasks and casting cell values in Spark."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.schemas import TEXT_LIMITS
from nightledger.session import shuffle_task_count
from nightledger.sources import file_names
from nightledger.sources.xlsx import RAW_ROW_SCHEMA, unpack_sheets


@dataclass(frozen=True)
class SheetSpec:
    """The file prefix, exact sheet name, column types and maximum text lengths for one kind of workbook."""

    kind: str
    name: str
    columns: dict[str, str]
    widths: dict[str, int]


BLACKLIST_SHEET = SheetSpec(
    file_names.BLACKLIST,
    "blacklist",
    {"entry_dt": "date", "passport_num": "string"},
    TEXT_LIMITS["blacklist_rows"],
)
TERMINALS_SHEET = SheetSpec(
    file_names.TERMINALS,
    "terminals",
    {
        "terminal_id": "string",
        "terminal_type": "string",
        "terminal_city": "string",
        "terminal_address": "string",
    },
    TEXT_LIMITS["terminal_rows"],
)


def _as_text(cell: str) -> str:
    number = f"try_cast({cell}.number as decimal(38,10))"
    return f"coalesce({cell}.text, if({number} % 1 = 0, string(floor({number})), {cell}.number))"


def _as_date(cell: str) -> str:
    # Excel's 1900 date system counts a nonexistent 29 February 1900 (serial 60), so lower serials need a later epoch.
    serial = f"floor(try_cast({cell}.number as double))"
    epoch = f"case when from_1904 then date'1904-01-01' else date'1899-12-30' + int({serial} < 60) end"
    return rf"""
        case when {serial} between 0 and datediff(date'9999-12-31', {epoch}) then {epoch} + int({serial})
             when {cell}.text rlike r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'
             then try_cast({cell}.text as date)
        end"""


def repartition_workbooks(files_df: DataFrame) -> DataFrame:
    """Repartition workbooks across all tasks. Scans partition by file size, which underestimates the parsing cost."""
    return files_df.repartition(shuffle_task_count(files_df.sparkSession), "file_name")


def read_sheets(
    files_df: DataFrame, spec: SheetSpec, keep_blanks: bool = False
) -> DataFrame:
    """Read the non-header rows of each workbook matching `spec` in `files_df` (`file_name`, `file_date`, `content`).

    An unreadable file or missing sheet produces a single row with `problem` set. Blank rows are dropped
    and empty strings become null, unless `keep_blanks` is true.
    """
    parse_sheets = partial(unpack_sheets, sheet_name=spec.name, width=len(spec.columns))
    workbooks_df = files_df.where(f"startswith(file_name, '{spec.kind}')").select(
        "file_name", "file_date", "content"
    )
    df = workbooks_df.mapInArrow(parse_sheets, from_arrow_schema(RAW_ROW_SCHEMA)).where(
        "problem is not null or row_no > 1"
    )
    if not keep_blanks:
        df = df.selectExpr(
            "* except (cells)",
            "transform(cells, c -> if(c.text = '', null, c)) as cells",
        )
        df = df.where("problem is not null or exists(cells, c -> c is not null)")
    converters = {"string": _as_text, "date": _as_date}
    casts = (
        f"{converters[dtype](f'cells[{i}]')} as {name}"
        for i, (name, dtype) in enumerate(spec.columns.items())
    )
    return df.selectExpr("file_name", "row_no", "file_date", *casts, "problem")


def sheet_rows(sheets_df: DataFrame) -> DataFrame:
    """Return the data rows from the output of `read_sheets`, excluding error rows."""
    return sheets_df.where("problem is null").drop("problem")


def find_sheet_errors(sheets_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their `problem` (`unreadable` or `no_sheet`)."""
    return sheets_df.where("problem is not null").select("file_name", "problem")
