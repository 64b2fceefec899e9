"""Reference DuckDB SQL for the expected parsing results. Other packages build their queries on these CTEs."""

PARSED_LINES = r"""
split_lines as (
    select *, string_split(line, ';') as f from transaction_lines
    where line_no > 1 and line <> '' and starts_with(file_name, 'transactions')
),
checked_lines as (
    select *, case
        when len(f) <> 7 then 'field_count'
        when not regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            or starts_with(f[2], '0000') or try_cast(f[2] as timestamp) is null then 'bad_time'
        when not regexp_full_match(f[3], '-?\d{1,15}([,.]\d+)?') then 'bad_amount'
        when length(f[4]) > 20 or greatest(length(f[1]), length(f[5]), length(f[6]), length(f[7])) > 200
            then 'too_long'
    end as reason
    from split_lines
),
good_lines as (
    select file_name, nullif(f[1], '') as trans_id, try_cast(f[2] as timestamp) as trans_date,
        nullif(f[4], '') as card_num, nullif(f[5], '') as oper_type,
        try_cast(replace(f[3], ',', '.') as decimal(18,2)) as amt,
        nullif(f[6], '') as oper_result, nullif(f[7], '') as terminal, file_date
    from checked_lines where reason is null
)"""

EXTRACTS = """
extracted_clients as (select * from source_clients),
extracted_accounts as (select account as account_num, valid_to, client, create_dt, update_dt from source_accounts),
extracted_cards as (select card_num[:-2] as card_num, account as account_num, create_dt, update_dt from source_cards)"""
