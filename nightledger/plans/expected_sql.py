"""DuckDB SQL that states what each load returns on a fresh warehouse. Tests compare the two."""

from nightledger.fraud.expected_sql import LINKS, RULES
from nightledger.schemas import CLIENTS, SOURCE_DIMENSIONS, TERMINALS, Dimension
from nightledger.sources.expected_sql import EXTRACTS, PARSED_LINES

_RUN_TIME = "timestamp '2024-04-04 00:00:00'"
_CREATED = "date_trunc('second', s.create_dt + interval 500 millisecond)"
_CLIENT_ATTRIBUTES = ", ".join(CLIENTS.attributes)


def _union_source_dimensions(statement) -> str:
    return f"with {EXTRACTS} " + " union all ".join(
        f"({statement(dimension)})" for dimension in SOURCE_DIMENSIONS
    )


def _with_new_keys(subject: str, key: str, created: str = _CREATED) -> str:
    return f"""
    select *, false as is_new from dim_{subject}
    union all
    select s.* replace ({created} as create_dt, null as update_dt), true
    from extracted_{subject} s anti join dim_{subject} d on s.{key} = d.{key}"""


_CLIENTS = _with_new_keys("clients", "client_id")
_ACCOUNTS = _with_new_keys("accounts", "account_num")
_CARDS = _with_new_keys("cards", "card_num", f"coalesce({_CREATED}, {_RUN_TIME})")

LOAD_CLIENTS = f"with {EXTRACTS} {_CLIENTS}"
LOAD_ACCOUNTS = f"with {EXTRACTS} {_ACCOUNTS}"
LOAD_CARDS = f"with {EXTRACTS} {_CARDS}"

LOAD_TERMINALS = """
select *, null::date as loaded_on from dim_terminals
union all
select terminal_id, terminal_type, terminal_city, terminal_address, null, null, file_date
from terminal_rows r
where not exists (select 1 from dim_terminals d where d.terminal_id = r.terminal_id)
    and not exists (select 1 from terminal_rows e where e.terminal_id = r.terminal_id and e.file_date < r.file_date)"""

DAILY_RUN_WITH_HISTORY = f"""with {PARSED_LINES}, {EXTRACTS},
operations as (select date '2024-04-04' as night, * from (from fact_transactions union all by name from good_lines)),
listed as (select date '2024-04-04' as night, * from blacklist_rows),
terminals as (
    select date '2024-04-04' as night, * from (
        from dim_terminals
        union all by name
        select r.* from terminal_rows r anti join dim_terminals d on r.terminal_id = d.terminal_id
        where file_date = (select max(file_date) from terminal_rows)
    )
),
cards as ({_CARDS}), accounts as ({_ACCOUNTS}), clients as ({_CLIENTS}), {RULES}
select * from report"""

QUARANTINE_MALFORMED_LINES = f"""with {PARSED_LINES}
select file_name, line_no, reason, line from checked_lines where reason is not null"""

MERGE_TRANSACTIONS = f"""with {PARSED_LINES},
candidates as (from fact_transactions union all select * exclude (file_name) from good_lines)
select *, if(trans_id is null, 1, count(*) over (partition by trans_id)) as copies
from candidates
qualify trans_id is null or row_number() over (
    partition by trans_id
    order by file_date desc, trans_date desc, card_num desc, oper_type desc, amt desc, oper_result desc, terminal desc
) = 1"""

APPEND_TRANSACTIONS_BY_DAY = f"""with {PARSED_LINES},
stored as (
    select true as was_there, * from fact_transactions union all select false, * exclude (file_name) from good_lines
)
select trans_date::date as business_date, count(*) filter (was_there) as old_rows,
    count(*) filter (not was_there) as added_rows, coalesce(sum(amt), 0)::decimal(28,2) as amt_sum,
    max(file_date) as last_file_date
from stored group by all"""

RELOAD_CARD_HOLDERS = f"""with {EXTRACTS},
cards as (from extracted_cards), accounts as (from extracted_accounts), clients as (from extracted_clients), {LINKS}
select * from links"""

DELETE_MISSING_TERMINALS = """
select * from dim_terminals
where terminal_id is null or not exists (select 1 from terminal_rows)
    or terminal_id in (select terminal_id from terminal_rows qualify file_date = max(file_date) over ())"""

DELETE_MISSING_SOURCE_KEYS = _union_source_dimensions(
    lambda d: f"""
    select '{d.table}' as dimension, {d.key} as key_value, count(*) as deleted_rows
    from {d.table} anti join extracted_{d.subject} using ({d.key}) where {d.key} is not null group by all"""
)

UPSERT_CLIENTS = f"""
with winners as (
    select * from source_clients where client_id is not null
    qualify row_number() over (
        partition by client_id
        order by update_dt desc, create_dt desc, {", ".join(f"{name} desc" for name in CLIENTS.attributes)}
    ) = 1
),
pairs as (
    select d, s, s.client_id is not null
        and ({" or ".join(f"d.{name} is distinct from s.{name}" for name in CLIENTS.attributes)}) as differs
    from dim_clients d left join winners s on d.client_id = s.client_id
)
select d.*, 'kept' as action from pairs where not differs
union all select s.* replace (d.create_dt as create_dt, {_RUN_TIME} as update_dt), 'updated' from pairs where differs
union all
select client_id, {_CLIENT_ATTRIBUTES}, {_CREATED}, null, 'inserted'
from winners s anti join dim_clients using (client_id)"""

_LATEST_ACCOUNT_FILTER = """
    where account_num is not null
    qualify row_number() over (
        partition by account_num order by update_dt desc, create_dt desc, valid_to desc, client desc
    ) = 1"""

SYNC_ACCOUNTS = f"""with {EXTRACTS},
s as (from extracted_accounts {_LATEST_ACCOUNT_FILTER}), d as (from dim_accounts {_LATEST_ACCOUNT_FILTER})
select d.*, 'deleted' as action from d anti join s using (account_num)
union all select account_num, valid_to, client, {_CREATED}, null, 'inserted' from s anti join d using (account_num)
union all
select account_num, s.valid_to, s.client, d.create_dt, {_RUN_TIME}, 'updated' from s join d using (account_num)
where s.valid_to is distinct from d.valid_to or s.client is distinct from d.client
union all
select d.*, 'kept' from d join s using (account_num)
where s.valid_to is not distinct from d.valid_to and s.client is not distinct from d.client"""


def _changes(d: Dimension) -> str:
    value_sets = ", ".join(
        f"list_sort(list(distinct {name})) as {name}" for name in d.attributes
    )
    per_key = f"select {d.key} as id, {value_sets} from {{}} where {d.key} is not null group by id"
    differing = ", ".join(
        f"if(s.{name} is distinct from d.{name}, '{name}', null)"
        for name in d.attributes
    )
    return f"""
    select '{d.table}' as dimension, coalesce(s.id, d.id) as key_value,
        case when d.id is null then 'inserted' when s.id is null then 'deleted' else 'changed' end as change_type,
        if(change_type = 'changed', concat_ws(',', {differing}), null) as changed_columns
    from ({per_key.format(f"extracted_{d.subject}")}) s full join ({per_key.format(d.table)}) d on s.id = d.id
    where changed_columns is distinct from ''"""


SOURCE_CHANGE_FEED = _union_source_dimensions(_changes)

ADVANCE_HIGH_WATER_MARKS = (
    _union_source_dimensions(lambda d: f"""
        select '{d.table}' as table_name, coalesce(max({_CREATED}), '1900-01-01') as max_update_dt,
            count(*) as staged_rows
        from {d.source} s""")
    + " union all select 'dim_terminals', coalesce(max(file_date), '1900-01-01'), count(*) from terminal_rows"
)

INCREMENTAL_SOURCE_EXTRACT = _union_source_dimensions(lambda d: f"""
    select *, greatest(old_mark, max(changed_at) over ()) as new_mark from (
        select '{d.table}' as dimension, {d.key} as key_value, coalesce(update_dt, create_dt) as changed_at,
            (select coalesce(greatest(max(create_dt), max(update_dt)), '1900-01-01') from {d.table}) as old_mark
        from extracted_{d.subject}
    ) where changed_at > old_mark or changed_at is null""")


def _versions_sql(table: str, key: str, attributes: str, winner_first: str) -> str:
    return f"""
    with calendar as (select file_date, row_number() over (order by file_date) as n from {table} group by file_date),
    daily as (
        select * from {table} join calendar using (file_date) where {key} is not null
        qualify row_number() over (partition by {key}, file_date order by {winner_first}) = 1
    ),
    islands as (select *, n - row_number() over (partition by {key}, {attributes} order by n) as island from daily),
    runs as (
        select {key}, {attributes}, island, min(file_date) as valid_from, max(n) + 1 as n from islands group by all
    )
    select {key}, (row_number() over (partition by {key} order by valid_from))::int as version_no, {attributes},
        valid_from, file_date as valid_to,
        case when listed then 'changed' when file_date is not null then 'removed' end as closed_by
    from runs left join calendar using (n) left join (select {key}, n, true as listed from daily) using ({key}, n)"""


TERMINAL_VERSIONS = _versions_sql(
    "terminal_rows",
    "terminal_id",
    "terminal_type, terminal_city, terminal_address",
    "file_name desc, row_no desc",
)
BLACKLIST_VERSIONS = _versions_sql(
    "blacklist_rows", "passport_num", "entry_dt", "entry_dt"
)

MERGE_BLACKLIST = """
select passport_num, min(entry_dt) as entry_dt, min(file_date) as first_file_date, max(file_date) as last_file_date,
    count(distinct file_date) as days_listed,
    max(file_date) = (select max(file_date) from blacklist_rows) as still_listed
from blacklist_rows where passport_num is not null group by passport_num"""


def _refresh_sql(d: Dimension, staged: str, time: str) -> str:
    overlong = " or ".join(
        f"length(rtrim({name}, ' ')) > {width}" for name, width in d.widths.items()
    )
    return f"""(
    with checked as (select {d.key} as key_value, ({overlong}) is true as refused, {time} as created from {staged} s),
    counted as (
        select key_value, count(*) filter (refused) as refused_rows, count(*) filter (not refused) as fitting,
            count(*) filter (refused is null) as stored
        from (select key_value, refused from checked union all select {d.key}, null from {d.table}) group by all
    )
    select '{d.table}' as dimension, key_value, refused_rows,
        if(key_value is null or stored = 0, fitting, 0) as added_rows,
        if(key_value is not null and refused_rows + fitting = 0 and all_staged > 0, stored, 0) as deleted_rows,
        stored + added_rows - deleted_rows as final_rows,
        (select coalesce(max(created), '1900-01-01') from checked where not refused) as max_update_dt
    from counted, (select count(*) as all_staged from checked))"""


_LATEST_TERMINALS = (
    "(from terminal_rows where file_date = (select max(file_date) from terminal_rows))"
)

NIGHTLY_DIMENSION_REFRESH = (
    _union_source_dimensions(
        lambda d: _refresh_sql(d, f"extracted_{d.subject}", _CREATED)
    )
    + f" union all {_refresh_sql(TERMINALS, _LATEST_TERMINALS, 'file_date::timestamp')}"
)
