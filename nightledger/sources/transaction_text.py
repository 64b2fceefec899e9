"""Parse transaction files: a header followed by lines of seven unquoted, semicolon-delimited fields.

Files are read as text and split in Spark because the CSV reader skips whitespace-only lines,
parses timestamps leniently and can't report the line numbers of rejected records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from nightledger.errors import SkippedFileError
from nightledger.operators.skew import lookup_join
from nightledger.schemas import TRANSACTION_COLUMNS
from nightledger.sources.delivery import Delivery, decode_path
from nightledger.sources.file_names import TRANSACTIONS
from nightledger.storage.scratch import materialize

# Fields in file order; column names in the header are ignored.
FIELDS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
# Maximum length in characters of each text field, matching its target fact column.
FIELD_LIMITS = {
    "trans_id": 200,
    "card_num": 20,
    "oper_type": 200,
    "oper_result": 200,
    "terminal": 200,
}
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,15}([,.][0-9]+)?\z"
IS_DATA_LINE = f"line_no > 1 and line != '' and startswith(file_name, '{TRANSACTIONS}')"
IS_STAGED_DATA_LINE = "line_no > 1 and line is distinct from ''"

_TYPED_FIELDS = {
    "trans_date": f"if(trans_date rlike r'{TIME_PATTERN}', try_cast(trans_date as timestamp_ntz), null)",
    "amt": f"if(amt rlike r'{AMOUNT_PATTERN}', try_cast(replace(amt, ',', '.') as decimal(18,2)), null)",
} | {name: f"nullif({name}, '')" for name in FIELD_LIMITS}

_FAILURE_REASON_SQL = f"""
    case when _field_count != {len(FIELDS)} then 'field_count'
         when trans_date is null then 'bad_time'
         when amt is null then 'bad_amount'
         when {" or ".join(f"length({name}) > {limit}" for name, limit in FIELD_LIMITS.items())} then 'too_long'
    end"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line` into typed columns and add `reason`: the first failed validation check, or null."""
    # Exploding a single-element array stops the optimizer from inlining the split into every downstream filter.
    split_df = lines_df.selectExpr(
        "*", f"explode(array(split(line, ';', {len(FIELDS) + 1}))) as _fields"
    )
    field_exprs = (
        f"get(_fields, {position}) as {name}" for position, name in enumerate(FIELDS)
    )
    raw_df = split_df.selectExpr(
        *lines_df.columns, "size(_fields) as _field_count", *field_exprs
    )
    typed_df = raw_df.withColumns(
        {name: F.expr(expr) for name, expr in _TYPED_FIELDS.items()}
    )
    return typed_df.withColumn("reason", F.expr(_FAILURE_REASON_SQL)).drop(
        "_field_count"
    )


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines, excluding headers, empty lines and non-transaction files."""
    return parse_lines(lines_df.where(IS_DATA_LINE))


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the valid transactions with their source file name and date."""
    return parsed_df.where("reason is null").selectExpr(
        "file_name", *TRANSACTION_COLUMNS, "file_date"
    )


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines that failed validation, with their raw text."""
    return parsed_df.where("reason is not null").select(
        "file_name", "line_no", "reason", "line", "file_date"
    )


def parse_for_staging(lines_df: DataFrame) -> DataFrame:
    """Apply `parse_lines`, keeping the raw text only for lines that fail validation."""
    return parse_lines(lines_df).withColumn(
        "line", F.expr("if(reason is null, null, line)")
    )


def parse_scan(scan: DataFrame) -> DataFrame:
    """Parse a scan of text files (`encoded_place`, `split_start`, `line`) into staging rows.

    `position` increases by one per line within a split. It is non-deterministic until materialized,
    so write the rows before passing them to `staged_data_lines`.
    """
    return parse_for_staging(scan.withColumn("position", monotonically_increasing_id()))


def _compute_split_offsets(staged_df: DataFrame, delivery: Delivery) -> DataFrame:
    """Compute the `line_offset` that converts `position` to a line number for each file split in a delivery."""
    preceding_count = "sum(count(*)) over (partition by encoded_place order by split_start) - count(*)"
    offset = F.expr(f"{preceding_count} + 1 - min(position) as line_offset")
    splits_df = (
        staged_df.groupBy("encoded_place", "split_start")
        .agg(offset)
        .withColumn("place", decode_path("encoded_place"))
    )
    files_df = delivery.of_kind(TRANSACTIONS).where(lambda file: file.size > 0).places()
    splits_df = materialize(
        files_df.join(splits_df, "place", "left").drop("place"), "splits"
    )
    if (
        skipped_files := splits_df.where("split_start is null")
        .select("file_name")
        .collect()
    ):
        raise SkippedFileError(name for (name,) in skipped_files)
    return splits_df


def staged_data_lines(staged_df: DataFrame, delivery: Delivery) -> DataFrame:
    """Return a delivery's data lines from materialized staging rows, adding `file_name`, `file_date` and `line_no`.

    Large files are scanned in parallel splits. Each line number is the line's position within its split plus
    the line count of the preceding splits, which avoids sorting or shuffling the lines. Raises
    `SkippedFileError` if a non-empty file produced no splits.
    """
    return (
        lookup_join(
            staged_df,
            _compute_split_offsets(staged_df, delivery),
            ["encoded_place", "split_start"],
        )
        .withColumn("line_no", F.expr("position + line_offset"))
        .where(IS_STAGED_DATA_LINE)
        .drop("encoded_place", "split_start", "position", "line_offset")
    )
