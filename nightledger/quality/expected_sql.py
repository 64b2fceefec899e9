"""DuckDB SQL that states what each audit returns. Tests compare the two."""

from nightledger.schemas import DIMENSIONS, TEXT_LIMITS, TRANSACTION_COLUMNS
from nightledger.sources.expected_sql import PARSED_LINES

DELIVERY_INVENTORY = """
with files as (
    select file_name, file_date from transaction_lines union select file_name, file_date from blacklist_rows
    union select file_name, file_date from terminal_rows union select file_name, file_date from workbook_files
),
counts as (
    select file_date, count(*) filter (file_name ^@ 'transactions') as transaction_files,
        count(*) filter (file_name ^@ 'passport_blacklist') as blacklist_files,
        count(*) filter (file_name ^@ 'terminals') as terminal_files,
        count(*) filter (not regexp_matches(file_name, '^(transactions|passport_blacklist|terminals)')) as ignored_files
    from files group by all
)
select *, concat_ws(',', if(transaction_files = 0, 'transactions', null),
    if(blacklist_files = 0, 'passport_blacklist', null), if(terminal_files = 0, 'terminals', null)) as missing
from counts"""

OVERLONG_VALUE_CHECK = " union all ".join(
    f"""
    select '{table}' as table_name, '{name}' as column_name, {name} as bad_value,
        length(rtrim({name}{"[:-2]" if name == "card_num" else ""}, ' '))::int as value_length,
        {limit} as max_length, count(*) as occurrences
    from {table} where value_length > {limit} group by all"""
    for table, limits in TEXT_LIMITS.items()
    for name, limit in limits.items()
)

DUPLICATE_KEY_CHECK = " union all ".join(
    f"""
    select '{table}' as table_name, {key} as key_value, count(*) as row_count, count(distinct t) as distinct_rows
    from {table} t group by {key} having count(*) > 1 or {key} is null"""
    for table, key in [
        ("fact_transactions", "trans_id"),
        *((d.table, d.key) for d in DIMENSIONS),
    ]
)

UNLINKED_TRANSACTION_AUDIT = """
with chains as (
    select k.card_num, count(a.account_num) as accounts, count(c.client_id) as clients
    from dim_cards k left join dim_accounts a on k.account_num = a.account_num
        left join dim_clients c on a.client = c.client_id
    group by all
)
select file_date,
    case when f.card_num is null then 'null_card' when accounts is null then 'no_card'
        when accounts = 0 then 'no_account' when clients = 0 then 'no_client'
        when clients = 1 then 'linked' else 'multiplied' end as link_status,
    t.terminal_id is not null as terminal_known, count(*) as transactions,
    coalesce(sum(amt), 0)::decimal(28,2) as amt_sum
from fact_transactions f left join chains on f.card_num = chains.card_num
    left join (select distinct terminal_id from dim_terminals) t on f.terminal = t.terminal_id
group by all"""

LATE_DELIVERY_AUDIT = """
with judged as (
    select *, exists (select 1 from fact_transactions e where e.trans_id = f.trans_id and e.file_date < f.file_date)
        as sent_before
    from fact_transactions f
)
select file_date, (file_date - trans_date::date)::int as delay_days, count(*) as transactions,
    coalesce(sum(amt), 0)::decimal(28,2) as amt_sum, count(*) filter (sent_before) as resent
from judged group by all"""

RESENT_LINE_AUDIT = f"""with {PARSED_LINES},
copies as (
    select *, row_number() over (partition by line order by file_date, length(file_name), file_name) as copy
    from split_lines
)
select file_name, file_date, count(*) as data_lines, count(*) filter (copy > 1) as repeated_lines,
    repeated_lines / data_lines as repeated_share
from copies group by file_name, file_date"""

_VALUE_COLUMNS = TRANSACTION_COLUMNS[1:]

TRANSACTION_CORRECTIONS = f"""with {PARSED_LINES},
versions as (
    select *, min(file_date) over id as first_file_date, max(file_date) over id as last_file_date
    from (from fact_transactions union all by name from good_lines) window id as (partition by trans_id)
    qualify row_number() over (partition by trans_id, file_date order by {", ".join(f"{v} desc" for v in _VALUE_COLUMNS)}) = 1
)
select trans_id, a.first_file_date, a.last_file_date,
    concat_ws(',', {", ".join(f"if(a.{v} is distinct from b.{v}, '{v}', null)" for v in _VALUE_COLUMNS)}) as changed_columns,
    a.amt as first_amt, b.amt as last_amt
from versions a join versions b using (trans_id)
where a.file_date = a.first_file_date and b.file_date = b.last_file_date and changed_columns <> ''"""
