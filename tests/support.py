"""Helpers for building test tables and comparing results. All people, cards and passports in tests are synthetic."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.operators.graphs import CHUNK_ROWS_SETTING
from nightledger.operators.skew import MIN_SLICE_ROWS_SETTING
from nightledger.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts. Dates, timestamps and amounts may be strings; omitted columns are null."""
    types = dict(column.split() for column in SCHEMAS[table].split(", "))

    def parse_value(name, value):
        return (
            _TEXT_PARSERS[types[name]](str(value))
            if value is not None and types[name] in _TEXT_PARSERS
            else value
        )

    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    return pa.Table.from_pylist(
        [
            {name: parse_value(name, value) for name, value in row.items()}
            for row in rows
        ],
        schema,
    )


def frame(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            f"{data_dir}/{table}.parquet",
        )
    return str(data_dir)


def make_transaction(card, time, result="SUCCESS", amt=100, terminal="A", **overrides):
    """Build a fact table row. The date defaults to 2024-03-01, and `file_date` defaults to the transaction date."""
    time = f"2024-03-01 {time}" if time and "-" not in time else time
    row = {
        "card_num": card,
        "trans_date": time,
        "oper_result": result,
        "amt": amt,
        "terminal": terminal,
    }
    return (
        row
        | {"trans_id": f"{card} at {time}", "file_date": (time or "2024-03-01")[:10]}
        | overrides
    )


def make_cardholder_rows(name, prefix="dim", valid_to=None, **client):
    """Build dimension or source table rows for one client, account and card, all keyed by `name`."""
    client_defaults = {
        "last_name": name,
        "first_name": "F",
        "patronymic": "P",
        "passport_num": name,
        "phone": name,
    }
    account_col, padding = ("account_num", "") if prefix == "dim" else ("account", " ")
    return {
        f"{prefix}_clients": [{"client_id": name} | client_defaults | client],
        f"{prefix}_accounts": [
            {account_col: name, "client": name, "valid_to": valid_to}
        ],
        f"{prefix}_cards": [{"card_num": name + padding, account_col: name}],
    }


def make_transaction_lines(day, *lines):
    """Build the `transaction_lines` table for one file dated on the given day of March 2024."""
    file_metadata = {
        "file_name": f"transactions_{day:02d}032024.txt",
        "file_date": f"2024-03-{day:02d}",
    }
    return {
        "transaction_lines": [
            file_metadata | {"line_no": n, "line": line}
            for n, line in enumerate(lines, start=2)
        ]
    }


def merge_tables(*datasets):
    """Merge dicts of table name to rows, concatenating the rows for each table."""
    return {
        table: [row for dataset in datasets for row in dataset.get(table, [])]
        for table in SCHEMAS
    }


def collect_as_strings(rows, *columns):
    """Collect a DataFrame as sorted tuples of strings to keep expected values short."""
    selected_df = rows.select(*columns) if columns else rows
    string_rows = [
        tuple(None if value is None else str(value) for value in row)
        for row in selected_df.collect()
    ]
    return sorted(
        string_rows, key=lambda row: [(value is None, value) for value in row]
    )


def plan_of(rows):
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def _to_multiset(rows):
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    missing = expected - actual
    unexpected = actual - expected
    assert not missing and not unexpected, (
        f"{missing.total()} of {expected.total()} rows are missing, such as {list(missing)[:3]}; "
        f"{unexpected.total()} are too many, such as {list(unexpected)[:3]}"
    )


# Disable automatic broadcast joins and use tiny slices so that small tables exercise the large-data code paths.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_SETTING: "2",
    CHUNK_ROWS_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
