"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from dataclasses import dataclass

TRANSACTION_COLUMNS = (
    "trans_id",
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
)
AUDIT_COLUMNS = ("create_dt", "update_dt")

_AUDIT_SCHEMA = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_SHEET_ROW_SCHEMA = "file_name string, row_no bigint, file_date date"
_TERMINAL_SCHEMA = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
_CLIENT_SCHEMA = (
    "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
    "passport_num string, passport_valid_to date, phone string"
)

SCHEMAS = {
    "transaction_lines": "file_name string, line_no bigint, file_date date, line string",
    "blacklist_rows": f"{_SHEET_ROW_SCHEMA}, entry_dt date, passport_num string",
    "terminal_rows": f"{_SHEET_ROW_SCHEMA}, {_TERMINAL_SCHEMA}",
    "workbook_files": "file_name string, file_date date, content binary",
    "source_clients": f"{_CLIENT_SCHEMA}, {_AUDIT_SCHEMA}",
    "source_accounts": f"account string, valid_to date, client string, {_AUDIT_SCHEMA}",
    "source_cards": f"card_num string, account string, {_AUDIT_SCHEMA}",
    "fact_transactions": (
        "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), "
        "oper_result string, terminal string, file_date date"
    ),
    "dim_clients": f"{_CLIENT_SCHEMA}, {_AUDIT_SCHEMA}",
    "dim_accounts": f"account_num string, valid_to date, client string, {_AUDIT_SCHEMA}",
    "dim_cards": f"card_num string, account_num string, {_AUDIT_SCHEMA}",
    "dim_terminals": f"{_TERMINAL_SCHEMA}, {_AUDIT_SCHEMA}",
}

# Width in characters of the warehouse column that each input column is loaded into.
TEXT_LIMITS = {
    "source_clients": {
        "client_id": 10,
        "last_name": 20,
        "first_name": 20,
        "patronymic": 20,
        "passport_num": 15,
        "phone": 18,
    },
    "source_accounts": {"account": 20, "client": 10},
    "source_cards": {"card_num": 20, "account": 20},
    "terminal_rows": {
        "terminal_id": 200,
        "terminal_type": 200,
        "terminal_city": 200,
        "terminal_address": 200,
    },
    "blacklist_rows": {"passport_num": 200},
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. `key` is a business key and may be null or duplicated."""

    subject: str
    key: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.subject}"

    @property
    def staging(self) -> str:
        return f"stg_{self.subject}"

    @property
    def source(self) -> str:
        return f"source_{self.subject}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes, *AUDIT_COLUMNS)

    @property
    def widths(self) -> dict[str, int]:
        """The input table's `TEXT_LIMITS`, keyed by the dimension's column names."""
        limits = TEXT_LIMITS.get(self.source, TEXT_LIMITS["terminal_rows"])
        return {
            "account_num" if name == "account" else name: width
            for name, width in limits.items()
        }


CLIENTS = Dimension(
    "clients",
    "client_id",
    (
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
)
ACCOUNTS = Dimension("accounts", "account_num", ("valid_to", "client"))
CARDS = Dimension("cards", "card_num", ("account_num",))
TERMINALS = Dimension(
    "terminals", "terminal_id", ("terminal_type", "terminal_city", "terminal_address")
)

SOURCE_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*SOURCE_DIMENSIONS, TERMINALS)
