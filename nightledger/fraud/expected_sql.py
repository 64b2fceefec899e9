"""DuckDB SQL that states what each fraud query returns, with plain joins and windows. Tests compare the two."""

from nightledger.sources.expected_sql import PARSED_LINES

# The rules read `operations`, `listed`, `terminals`, `cards`, `accounts` and `clients`. Each value of `night`,
# the report date, is judged on its own.
LINKS = """
links as (
    select k.card_num, a.account_num, a.valid_to, c.client_id, c.passport_num as passport, c.passport_valid_to,
        c.last_name || ' ' || c.first_name || ' ' || c.patronymic as fio, c.phone
    from cards k join accounts a on k.account_num = a.account_num join clients c on a.client = c.client_id
)"""

RULES = f"""{LINKS},
payments as (
    select o.*, l.* exclude (card_num),
        coalesce(l.passport_valid_to, date '2900-01-01') < o.trans_date as passport_expired,
        exists (select 1 from listed b where b.passport_num = l.passport and b.night = o.night) as blacklisted,
        l.valid_to < o.trans_date as account_expired
    from operations o join links l using (card_num) where o.oper_result = 'SUCCESS'
),
document_hits as (
    select '1' as event_type, * from payments where passport_expired or blacklisted
    union all select '2', * from payments where account_expired
),
city_changes as (
    select o.*, lag(t.terminal_city) over card as from_city, t.terminal_city as to_city,
        date_diff('second', lag(trans_date) over card, trans_date) as gap_seconds
    from operations o join terminals t on o.terminal = t.terminal_id and o.night = t.night
    where oper_result = 'SUCCESS' and card_num is not null
    window card as (partition by o.night, card_num order by trans_date, trans_id, t.terminal_city)
    qualify from_city <> to_city
),
jumps as (select * from city_changes where gap_seconds % 86400 < 3600),
falling_fours as (
    select *, lag(trans_date, 3) over card as first_ts, lag(amt, 3) over card as first_amt,
        date_diff('second', first_ts, trans_date) as span_seconds,
        [lag(oper_result, 3) over card, lag(oper_result, 2) over card, lag(oper_result) over card, oper_result]
            as results
    from operations where card_num is not null
    window card as (partition by night, card_num order by trans_date, trans_id, amt, oper_result, terminal)
    qualify first_amt > lag(amt, 2) over card and lag(amt, 2) over card > lag(amt) over card
        and lag(amt) over card > amt
),
slow_probes as (select * from falling_fours where results = ['SUCCESS', 'REJECT', 'REJECT', 'REJECT']),
probes as (select * from slow_probes where span_seconds <= 1200),
sequence_hits as (
    select '3' as event_type, night, card_num, trans_id, trans_date from jumps
    union all select '4', night, card_num, trans_id, trans_date from probes
),
evidence as (
    select event_type, client_id, card_num, trans_id, trans_date from document_hits
    union select event_type, client_id, card_num, trans_id, trans_date from sequence_hits join links using (card_num)
),
report as (
    select min(trans_date)::date as event_dt, passport, fio, phone, event_type, night as report_dt
    from document_hits group by all
    union all
    select first_jump::date, passport, fio, phone, '3', night
    from (select night, card_num, min(trans_date) as first_jump from jumps group by all) join links using (card_num)
    union all
    select trans_date::date, passport, fio, phone, '4', night from probes join links using (card_num)
)"""

STORED_DIMENSIONS = """
nights as (select distinct night from operations),
listed as (select unnest((select list(night) from nights)) as night, * from blacklist_rows),
terminals as (select unnest((select list(night) from nights)) as night, * from dim_terminals),
cards as (from dim_cards), accounts as (from dim_accounts), clients as (from dim_clients)"""

_SINGLE_RUN_OPERATIONS = "select date '2024-04-04' as night, * from fact_transactions"
_NIGHTLY_OPERATIONS = "select file_date + 1 as night, * from fact_transactions"
_FULL_HISTORY_CTES = (
    f"with operations as ({_SINGLE_RUN_OPERATIONS}), {STORED_DIMENSIONS}, {RULES}"
)
_NIGHTLY_CTES = (
    f"with operations as ({_NIGHTLY_OPERATIONS}), {STORED_DIMENSIONS}, {RULES}"
)

FRAUD_REPORT = f"{_FULL_HISTORY_CTES} select * from report"
FRAUD_INVALID_PASSPORT = f"{FRAUD_REPORT} where event_type = '1'"
FRAUD_EXPIRED_ACCOUNT = f"{FRAUD_REPORT} where event_type = '2'"
FRAUD_TWO_CITIES = f"{FRAUD_REPORT} where event_type = '3'"
FRAUD_AMOUNT_PROBING = f"{FRAUD_REPORT} where event_type = '4'"
FRAUD_REPORT_BACKFILL = f"{_NIGHTLY_CTES} select * from report"
FRAUD_EVIDENCE = f"{_FULL_HISTORY_CTES} select * from evidence"

CLIENT_RISK_RANKING = f"""{_FULL_HISTORY_CTES}
select client_id, count(*) filter (event_type = '1') as hits_1, count(*) filter (event_type = '2') as hits_2,
    count(*) filter (event_type = '3') as hits_3, count(*) filter (event_type = '4') as hits_4,
    count(distinct event_type)::int as rules_broken,
    rank() over (order by count(distinct event_type) desc, count(*) desc) as risk_rank
from evidence group by client_id"""

FRAUD_DAILY_SUMMARY = f"""{_FULL_HISTORY_CTES},
dated as (
    select *, trans_date::date as event_dt, min(event_dt) over (partition by event_type, client_id) as first_dt
    from evidence where trans_date is not null
)
select event_dt, event_type, count(distinct (card_num, trans_id, trans_date)) as hits,
    count(distinct card_num) as cards, count(distinct client_id) as clients,
    count(distinct client_id) filter (event_dt = first_dt) as new_clients
from dated group by all"""

FRAUD_PASSPORT_AS_OF_LISTING = f"""{_FULL_HISTORY_CTES},
judged as (
    select *, exists (
        select 1 from blacklist_rows b where b.passport_num = p.passport and b.entry_dt <= p.trans_date
    ) as already_listed
    from payments p
)
select passport, fio, phone, min(trans_date)::date as event_dt,
    min(trans_date) filter (passport_expired) as first_expired_ts,
    min(trans_date) filter (already_listed) as first_listed_ts
from judged where passport_expired or already_listed group by all"""

REPEAT_FINDINGS = f"""{_FULL_HISTORY_CTES},
found as (select distinct event_type, passport, fio, phone, file_date from document_hits),
streaks as (
    select *, file_date - (row_number() over (partition by event_type, passport, fio, phone order by file_date))::int
        as streak
    from found
),
measured as (select *, count(*) over (partition by event_type, passport, fio, phone, streak) as days from streaks)
select event_type, passport, fio, phone, min(file_date) as first_day, max(file_date) as last_day,
    count(*) as days_found, max(days) as longest_streak
from measured group by all"""

INVALID_DOCUMENT_EXPOSURE = f"""
with operations as materialized (select *, row_number() over () as fact_row from ({_SINGLE_RUN_OPERATIONS})),
{STORED_DIMENSIONS}, {RULES},
exposed as (
    select client_id, 'passport_expired' as reason, fact_row from payments where passport_expired
    union select client_id, 'blacklisted', fact_row from payments where blacklisted
    union select client_id, 'account_expired', fact_row from payments where account_expired
)
select client_id, reason, count(*) as transactions, count(distinct card_num) as cards,
    coalesce(sum(amt), 0)::decimal(28,2) as amt_sum, min(trans_date) as first_ts, max(trans_date) as last_ts
from exposed join operations using (fact_row) group by all"""

BLACKLIST_RETRO_SCREENING = f"""{_FULL_HISTORY_CTES},
entries as (select passport_num as passport, min(entry_dt) as entry_dt from blacklist_rows group by all)
select distinct passport, client_id, card_num, trans_id, trans_date, amt, entry_dt,
    (entry_dt - trans_date::date)::int as days_before
from payments join entries using (passport) where days_before between 1 and 30"""

BLACKLIST_NEAR_MISSES = """
select c.client_id, c.passport_num as client_passport, b.passport_num as listed_passport, min(b.entry_dt) as entry_dt
from dim_clients c join blacklist_rows b
    on regexp_replace(c.passport_num, '[^0-9]', '', 'g') = nullif(regexp_replace(b.passport_num, '[^0-9]', '', 'g'), '')
where not exists (select 1 from blacklist_rows same where same.passport_num = c.passport_num) group by all"""

EXPIRY_WATCHLIST = f"""{_FULL_HISTORY_CTES},
used_documents as (
    select 'passport' as document_type, passport as document_num, passport_valid_to as expires_on, * from payments
    union all select 'account', account_num, valid_to, * from payments
)
select client_id, document_type, document_num, expires_on, (expires_on - night)::int as days_left,
    count(distinct card_num) as active_cards, max(trans_date) filter (trans_date < night) as last_success_ts
from used_documents where days_left between 0 and 30 group by all"""

FRAUD_TWO_CITIES_ELAPSED = f"""{_FULL_HISTORY_CTES},
first_changes as (
    select * from city_changes where gap_seconds < 3600
    qualify row_number() over (partition by card_num order by trans_date, trans_id, to_city) = 1
)
select card_num, trans_date as event_ts, from_city, to_city, gap_seconds, passport, fio, phone
from first_changes join links using (card_num)"""

FRAUD_TWO_CITIES_AS_OF_TERMINAL = f"""with {PARSED_LINES},
paid as (
    select *, row_number() over () as line_id from good_lines where oper_result = 'SUCCESS' and card_num is not null
),
placed as (
    select p.*, t.terminal_city
    from paid p join terminal_rows t on t.terminal_id = p.terminal and t.file_date <= p.trans_date::date
    qualify row_number() over (partition by line_id order by t.file_date desc, t.file_name desc, t.row_no desc) = 1
)
select card_num, trans_id, trans_date, lag(terminal_city) over card as from_city, terminal_city as to_city,
    date_diff('second', lag(trans_date) over card, trans_date) as gap_seconds
from placed window card as (partition by card_num order by trans_date, trans_id, terminal_city)
qualify from_city <> to_city and gap_seconds % 86400 < 3600"""

CITY_PAIR_JUMPS = f"""{_FULL_HISTORY_CTES}
select from_city, to_city, count(*) as jumps, count(distinct card_num) as cards,
    count(*) filter (gap_seconds < 3600) as within_hour, min(gap_seconds) as min_gap_seconds
from jumps group by all"""

FRAUD_PROBING_THEN_SUCCESS = f"""{_FULL_HISTORY_CTES}
select card_num, trans_id, trans_date as event_ts, first_amt, amt, passport, fio, phone
from falling_fours join links using (card_num)
where results = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS'] and span_seconds <= 1200"""

PROBING_RUNS = """
with placed as (
    select *, row_number() over card as place, lag(oper_result) over card as earlier_result,
        lead(oper_result) over card as later_result,
        oper_result = 'REJECT' and trans_date is not null and amt is not null as is_attempt,
        lag(amt) over card > amt as falls
    from fact_transactions where card_num is not null
    window card as (partition by card_num order by trans_date, trans_id, amt, oper_result)
),
joined as (
    select *, is_attempt and falls and lag(is_attempt) over (partition by card_num order by place) as continues
    from placed
),
stretches as (
    select *, count(*) filter (continues is not true) over (partition by card_num order by place) as stretch
    from joined
)
select card_num, (row_number() over (partition by card_num order by stretch))::int as run_no, count(*) as attempts,
    first(trans_date order by place) as first_ts, last(trans_date order by place) as last_ts,
    first(amt order by place) as first_amt, last(amt order by place) as last_amt,
    first(earlier_result order by place) as result_before, last(later_result order by place) as result_after
from stretches group by card_num, stretch having count(*) >= 3"""

PROBING_TERMINAL_RANKING = f"""{_FULL_HISTORY_CTES},
traffic as (select terminal, count(*) as transactions from fact_transactions group by all)
select terminal, count(*) as matches, count(distinct card_num) as cards, transactions,
    count(*) / transactions as match_rate, rank() over (order by count(*) desc) as terminal_rank
from probes join traffic using (terminal) group by terminal, transactions"""

RULE_THRESHOLD_BACKTEST = f"""{_FULL_HISTORY_CTES},
limits as (select unnest([5, 10, 20, 30, 60, 120]) as limit_minutes)
select '3' as event_type, limit_minutes, count(card_num) as hits, count(distinct card_num) as cards
from limits left join city_changes on gap_seconds < limit_minutes * 60 group by limit_minutes
union all
select '4', limit_minutes, count(card_num), count(distinct card_num)
from limits left join slow_probes on span_seconds <= limit_minutes * 60 group by limit_minutes"""

_DISTINCT_HITS = (
    "select distinct event_type, card_num, trans_id, trans_date from sequence_hits"
)

FINDINGS_MISSED_BY_DAILY_RUNS = f"""
with overall as ({_FULL_HISTORY_CTES} {_DISTINCT_HITS}), nightly as ({_NIGHTLY_CTES} {_DISTINCT_HITS})
select *, 'missed' as status from (from overall except from nightly)
union all select *, 'spurious' from (from nightly except from overall)"""

_FROM_SUCCESSFUL_TRANSACTIONS = "from fact_transactions where oper_result = 'SUCCESS' and card_num is not null and terminal is not null"

COMMON_POINTS_OF_COMPROMISE = f"""{_FULL_HISTORY_CTES},
customers as (
    select terminal, count(distinct card_num) as cards,
        count(distinct card_num) filter (trans_date < probed_at) as probed_cards
    from ({_FROM_SUCCESSFUL_TRANSACTIONS}) left join (select card_num, min(first_ts) as probed_at from probes group by all) using (card_num)
    group by terminal
),
compared as (select *, cards * (sum(probed_cards) over () / sum(cards) over ()) as expected_cards from customers),
bounded as (
    select *, exp(probed_cards - expected_cards) * pow(expected_cards / probed_cards, probed_cards) as p_value
    from compared where probed_cards > expected_cards
)
select *, p_value * (select count(*) from customers) <= 0.05 as flagged,
    row_number() over (order by p_value, terminal) as terminal_rank
from bounded where p_value <= 0.05"""

REFUNDS_WITHOUT_PURCHASE = f"""
with customers as (
    select terminal, card_num, count(*) filter (oper_type = 'REFUND') as refunds,
        sum(abs(amt)) filter (oper_type = 'REFUND') as refunded,
        coalesce(sum(abs(amt)) filter (oper_type = 'PURCHASE'), 0) as bought
    {_FROM_SUCCESSFUL_TRANSACTIONS} group by all
)
select terminal, count(*) as cards, sum(refunds)::bigint as refunds,
    sum(refunded - bought)::decimal(28,2) as uncovered_amt
from customers where refunded > bought group by all"""
