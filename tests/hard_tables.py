"""Generators for complete sets of skewed and edge-case input tables. All data is synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.schemas import SCHEMAS
from tests.support import write_tables

# Columns to skew by assigning one hot key to about a third of the rows.
_HOT_COLUMNS = {
    "fact_transactions": ("card_num", "terminal"),
    "source_clients": ("phone",),
    "source_accounts": ("client",),
    "dim_accounts": ("client",),
    "terminal_rows": ("terminal_id",),
    "blacklist_rows": ("passport_num",),
}
_NON_NULL_COLUMNS = {"file_name", "file_date", "row_no", "line_no", "line", "content"}


def write_skewed_copy(data_dir, output_dir):
    """Copy the tables, injecting hot keys, random nulls, duplicate rows and one heavily duplicated transaction."""
    rng = random.Random(5)
    for table in SCHEMAS:
        original = pq.read_table(f"{data_dir}/{table}.parquet")
        rows = original.to_pylist()
        hot_row = dict(rows[len(rows) // 2])
        for row in rows:
            row.update(
                (name, hot_row[name])
                for name in _HOT_COLUMNS.get(table, ())
                if rng.random() < 1 / 3
            )
            row.update(
                (name, None)
                for name in list(row)
                if name not in _NON_NULL_COLUMNS and rng.random() < 0.02
            )
        if "file_name" not in hot_row:
            rows += rng.sample(rows, len(rows) // 20)
        if table == "fact_transactions":
            rows += [hot_row] * (len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), f"{output_dir}/{table}.parquet"
        )
    return str(output_dir)


# The last two keys sort in opposite orders by code point and by UTF-16 code unit.
_KEYS = (
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "b",
    "1 2",
    "1-2",
    "012",
    "<&_x0041_\t",
    "ё",
    "ｚ",
    "😀",
)
_WORDS = (None, "", "x", "x", "X", "y")
_DAYS = [date(2024, 3, 27) + timedelta(days) for days in (0, 1, 2, 3, 4, 5, 7, 8)]
_EXPIRIES = (
    None,
    date(1500, 1, 1),
    *_DAYS,
    date(2024, 5, 4),
    date(2024, 5, 5),
    date(9999, 12, 31),
)
_HOUR_OFFSETS_SECONDS = (-1201, -1200, -600, -1, 0, 0, 1, 600, 1200, 3599, 3600, 9000)


class _EdgeCaseGenerator(random.Random):
    """Generates rows from a small set of rule boundary values to force all kinds of ties and collisions."""

    def audit_times(self, microseconds):
        timestamps = [
            datetime(year, 3, 31, 2, 59, 59, us)
            for year in (1899, 1969, 2024)
            for us in microseconds
        ]
        return {
            "create_dt": self.choice([None, *timestamps]),
            "update_dt": self.choice([None] * 4 + timestamps),
        }

    def client(self):
        keys = {name: self.choice(_KEYS) for name in ("client_id", "passport_num")}
        names = {
            name: self.choice(_WORDS)
            for name in ("last_name", "first_name", "patronymic")
        }
        phone = self.choice([*_KEYS[:5], *["+0 000 000 00 00"] * 9])
        return (
            keys | names | {"passport_valid_to": self.choice(_EXPIRIES), "phone": phone}
        )

    def account(self, key_col):
        return {
            key_col: self.choice(_KEYS),
            "valid_to": self.choice(_EXPIRIES),
            "client": self.choice(_KEYS),
        }

    def card(self, account_col, padding=""):
        card_num = self.choice(_KEYS)
        return {
            "card_num": card_num and card_num + padding,
            account_col: self.choice(_KEYS),
        }

    def terminal(self):
        return {
            "terminal_id": self.choice(_KEYS[:7]),
            "terminal_city": self.choice(_WORDS),
        }

    def listing(self):
        return {
            "passport_num": self.choice(_KEYS[::2]),
            "entry_dt": self.choice(_EXPIRIES),
        }

    def operations(self):
        """Yield a few transactions for one card, often resembling the amount-probing fraud pattern."""
        card = self.choice(_KEYS)
        base_time = datetime.fromordinal(self.choice(_DAYS).toordinal()).replace(
            hour=self.choice([0, 0, 2, 9, 15, 20])
        )
        results = self.choice(["SRRR", "SRRR", "RRRS", "SRRRRR", "SS", "SS", "S-s"])
        for index, seconds in enumerate(
            sorted(self.choices(_HOUR_OFFSETS_SECONDS, k=len(results)))
        ):
            time = base_time + timedelta(seconds=seconds)
            row = {
                "trans_id": self.choice(
                    [None, "same", *[f"{index}-{self.randrange(99)}"] * 6]
                ),
                "trans_date": self.choice([None, *[time] * 30]),
                "card_num": card,
                "oper_type": self.choice([None, "PURCHASE", "REFUND"]),
                "amt": self.choice([None, 2, *[3 - index] * 20]),
                "oper_result": {
                    "S": "SUCCESS",
                    "R": "REJECT",
                    "s": "success",
                    "-": None,
                }[results[index]],
                "terminal": self.choice(_KEYS[:8]),
                "file_date": time.date()
                + timedelta(self.choice([-1, 3, *[0, 0, 1, 2] * 5])),
            }
            yield from [row] * self.choice([2, *[1] * 20])

    def line(self, row):
        fields = (
            "trans_id",
            "trans_date",
            "amt",
            "card_num",
            "oper_type",
            "oper_result",
            "terminal",
        )
        text = ";".join("" if row[name] is None else str(row[name]) for name in fields)
        return {"line": self.choice(["", text + ";", *[text] * 150])}

    def in_files(self, prefixes, row_number_col, rows):
        for row_number, row in enumerate(rows, start=2):
            day = self.choice(_DAYS)
            name = (
                f"{self.choice(prefixes)}_{day:%d%m%Y}{self.choice(['', ' [1]+%41'])}"
            )
            yield row | {
                "file_name": name,
                "file_date": day,
                row_number_col: row_number,
            }


def write_edge_case_tables(output_dir, seed):
    """Write small tables dominated by nulls, duplicate keys, tied timestamps and boundary values."""
    generator = _EdgeCaseGenerator(seed)

    def make_dimension_rows(make_row, microseconds=(0,)):
        rows = [make_row() | generator.audit_times(microseconds) for _ in range(16)]
        return rows + rows[:2]

    def make_source_rows(make_row):
        return make_dimension_rows(make_row, microseconds=(0, 499_999, 500_000))

    lines = [generator.line(row) for _ in range(70) for row in generator.operations()]
    return write_tables(
        output_dir,
        fact_transactions=[row for _ in range(300) for row in generator.operations()],
        transaction_lines=generator.in_files(
            ["transactions"] * 20 + ["Transactions"], "line_no", lines
        ),
        blacklist_rows=generator.in_files(
            ["passport_blacklist"], "row_no", [generator.listing() for _ in range(9)]
        ),
        terminal_rows=generator.in_files(
            ["terminals"], "row_no", [generator.terminal() for _ in range(60)]
        ),
        dim_clients=make_dimension_rows(generator.client),
        dim_accounts=make_dimension_rows(lambda: generator.account("account_num")),
        dim_cards=make_dimension_rows(lambda: generator.card("account_num")),
        dim_terminals=make_dimension_rows(generator.terminal),
        source_clients=make_source_rows(generator.client),
        source_accounts=make_source_rows(lambda: generator.account("account")),
        source_cards=make_source_rows(
            lambda: generator.card("account", generator.choice(["", " ", " ", "😀"]))
        ),
    )
