"""DuckDB reference queries for tests. Each computes a stream's expected final table from the full input."""

from nightledger.fraud.expected_sql import RULES, STORED_DIMENSIONS
from nightledger.sources.expected_sql import PARSED_LINES

_ON_TIME = "from fact_transactions where file_date - trans_date::date between 0 and 2"


def _rules_sql(from_clause: str) -> str:
    return f"operations as (select date '2024-04-04' as night, * {from_clause}), {STORED_DIMENSIONS}, {RULES}"


STREAM_DEDUPLICATE_TRANSACTIONS = """
select * from fact_transactions
qualify trans_id is null or row_number() over (
    partition by trans_id order by file_date, trans_date, card_num, oper_type, amt, oper_result, terminal
) = 1"""

STREAM_DOCUMENT_ALERTS = f"""with {_rules_sql("from fact_transactions")}
select event_type, passport, fio, phone, min(trans_date) as first_ts, max(trans_date) as last_ts
from document_hits group by all"""

STREAM_TWO_CITIES = f"""with {_rules_sql(_ON_TIME)}
select card_num, trans_id, trans_date, from_city, to_city, gap_seconds from jumps"""

STREAM_AMOUNT_PROBING = f"""with {_rules_sql(_ON_TIME)}
select card_num, trans_id, trans_date, amt, first_ts, first_amt from probes"""

STREAM_CARD_BURSTS = f"""
with moments as (
    select card_num, trans_date,
        trans_date - lag(trans_date) over (partition by card_num order by trans_date) > interval 20 minute as begins
    from (select distinct card_num, trans_date {_ON_TIME})
),
numbered as (select *, count(*) filter (begins) over (partition by card_num order by trans_date) as burst from moments)
select card_num, min(trans_date) as first_ts, max(trans_date) as last_ts, count(*) as operations,
    count(*) filter (oper_result = 'REJECT') as rejects, max(amt) as max_amt
from numbered join ({_ON_TIME}) using (card_num, trans_date) group by card_num, burst having count(*) >= 4"""

STREAM_BLACKLIST_MATCHES = f"""with {PARSED_LINES}, {_rules_sql("from good_lines")},
first_listed as (select passport_num as passport, min(file_date) as listed_on from blacklist_rows group by all)
select passport, client_id, card_num, trans_id, trans_date, greatest(min(file_date), min(listed_on)) as detected_on
from payments join first_listed using (passport) group by all"""

STREAM_TERMINAL_UPSERT = """
select terminal_id, terminal_type, terminal_city, terminal_address,
    min(file_date) over (partition by terminal_id) as first_seen, file_date as last_seen
from terminal_rows where terminal_id is not null
qualify row_number() over (partition by terminal_id order by file_date desc, file_name desc, row_no desc) = 1"""

STREAM_TERMINAL_REJECT_WINDOWS = f"""
select terminal, time_bucket(interval 20 minute, trans_date) - to_minutes(earlier) as window_start,
    count(*) as transactions, count(*) filter (oper_result = 'REJECT') as rejects,
    coalesce(sum(amt) filter (oper_result = 'REJECT'), 0)::decimal(28,2) as rejected_amt
from (select *, unnest([0, 20, 40]) as earlier {_ON_TIME}) where terminal is not null
group by all having rejects >= 3"""
