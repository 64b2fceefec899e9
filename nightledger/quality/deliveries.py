"""Data quality checks on incoming data before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from nightledger.functions.text import stored_length, strip_card_padding
from nightledger.operators.frames import first_per_key
from nightledger.schemas import TEXT_LIMITS
from nightledger.sources.file_names import BLACKLIST, TERMINALS, TRANSACTIONS
from nightledger.sources.transaction_text import IS_DATA_LINE

_FILE_COUNT_COLUMNS = {
    TRANSACTIONS: "transaction_files",
    BLACKLIST: "blacklist_files",
    TERMINALS: "terminal_files",
}


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Count distinct files of each kind and unrecognized files per `file_date`, and list the `missing` kinds."""
    count_exprs = (
        expr(f"count_if(startswith(file_name, '{kind}')) as {name}")
        for kind, name in _FILE_COUNT_COLUMNS.items()
    )
    missing_kind_exprs = ", ".join(
        f"if({name} = 0, '{kind}', null)" for kind, name in _FILE_COUNT_COLUMNS.items()
    )
    return (
        files_df.distinct()
        .groupBy("file_date")
        .agg(expr("count(*) as files"), *count_exprs)
        .selectExpr(
            "* except (files)",
            f"files - {' - '.join(_FILE_COUNT_COLUMNS.values())} as ignored_files",
            f"concat_ws(',', {missing_kind_exprs}) as missing",
        )
    )


def find_overlong_values(df: DataFrame, table: str) -> DataFrame:
    """Return the distinct input values that exceed their warehouse column width, checking all columns in one scan."""
    length_structs, any_too_long = [], lit(False)
    for name, limit in TEXT_LIMITS[table].items():
        length = stored_length(
            strip_card_padding(name) if name == "card_num" else col(name)
        )
        length_structs.append(
            struct(lit(name), col(name).alias("value"), length, lit(limit))
        )
        any_too_long |= length > limit
    columns = ("column_name", "bad_value", "value_length", "max_length")
    return (
        df.where(any_too_long)
        .select(
            lit(table).alias("table_name"),
            inline(array(*length_structs)).alias(*columns),
        )
        .where("value_length > max_length")
        .groupBy("table_name", *columns)
        .agg(expr("count(*) as occurrences"))
    )


def repeated_lines(lines_df: DataFrame) -> DataFrame:
    """Count each transaction file's data lines that duplicate a line in the same file or an earlier one.

    Loads identify files by name only. A `repeated_share` of 1 indicates a file resent under a different name.
    """
    data_lines_df = lines_df.where(IS_DATA_LINE)
    # Break same-day ties by name length: the copy is the file with a suffix such as " (1)".
    with_name_length_df = data_lines_df.withColumn("name_length", F.length("file_name"))
    first_occurrences_df = first_per_key(
        with_name_length_df, ["line"], ["file_date", "name_length", "file_name"]
    )
    return (
        data_lines_df.selectExpr("file_name", "file_date", "false as is_first")
        .unionByName(
            first_occurrences_df.selectExpr(
                "file_name", "file_date", "true as is_first"
            )
        )
        .groupBy("file_name", "file_date")
        .agg(
            expr("count_if(not is_first) as data_lines"),
            expr("sum(if(is_first, -1, 1)) as repeated_lines"),
        )
        .withColumn("repeated_share", expr("repeated_lines / data_lines"))
    )
