"""DuckDB SQL that states what each exact analytical query returns. Tests compare the two."""

from nightledger.fraud.expected_sql import LINKS
from nightledger.schemas import DIMENSIONS

_DEDUPLICATED_DIMENSIONS = ", ".join(f"""
    {d.subject} as (
        from {d.table}
        qualify row_number() over (partition by {d.key} order by {", ".join(f"{c} desc" for c in d.columns[1:])}) = 1
    )""" for d in DIMENSIONS)

ENRICH_TRANSACTIONS = f"""with {_DEDUPLICATED_DIMENSIONS}
select f.* exclude (file_date), k.account_num, c.client_id, c.passport_num as passport,
    c.last_name || ' ' || c.first_name || ' ' || c.patronymic as fio, t.terminal_type, t.terminal_city,
    exists (select 1 from blacklist_rows b where b.passport_num = c.passport_num) as blacklisted
from fact_transactions f left join cards k on f.card_num = k.card_num
    left join accounts a on k.account_num = a.account_num left join clients c on a.client = c.client_id
    left join terminals t on f.terminal = t.terminal_id"""

CARD_PREVIOUS_OPERATIONS = """
select card_num, row_number() over card as seq_no, trans_id, trans_date, amt, oper_result,
    lag(amt, 1) over card as prev_amt_1, lag(amt, 2) over card as prev_amt_2, lag(amt, 3) over card as prev_amt_3,
    lag(oper_result, 1) over card as prev_result_1, lag(oper_result, 2) over card as prev_result_2,
    lag(oper_result, 3) over card as prev_result_3,
    date_diff('second', lag(trans_date, 1) over card, trans_date) as seconds_since_1,
    date_diff('second', lag(trans_date, 3) over card, trans_date) as seconds_since_3
from fact_transactions where card_num is not null
window card as (partition by card_num order by trans_date, trans_id, amt, oper_result)"""

CARD_VELOCITY = """
select distinct card_num, trans_date, count(*) over short as operations_20m,
    count(*) filter (oper_result = 'REJECT') over short as rejects_20m, count(*) over long as operations_1h,
    coalesce(sum(amt) filter (oper_result = 'SUCCESS') over long, 0)::decimal(28,2) as success_amt_1h
from fact_transactions where card_num is not null and trans_date is not null
window short as (partition by card_num order by trans_date range interval 20 minute preceding),
    long as (partition by card_num order by trans_date range interval 1 hour preceding)"""

DAILY_CITY_TURNOVER = """
with cities as (select terminal_id as terminal, min(terminal_city) as terminal_city from dim_terminals group by all)
select trans_date::date as business_date, terminal_city, oper_type, count(*) as transactions,
    count(*) filter (oper_result = 'SUCCESS') as successes, count(*) filter (oper_result = 'REJECT') as rejects,
    coalesce(sum(amt) filter (oper_result = 'SUCCESS'), 0)::decimal(28,2) as success_amt,
    count(distinct card_num) as cards, rejects / nullif(successes + rejects, 0) as reject_rate
from fact_transactions left join cities using (terminal) group by business_date, terminal_city, oper_type"""

_NEIGHBOURS = """
known as (from source_clients where client_id is not null),
neighbours as (
    select a.client_id as here, b.client_id as there from known a join known b using (passport_num)
    where passport_num <> ''
    union
    select a.client_id, b.client_id from known a join known b using (phone) where phone not in ('', '+0 000 000 00 00')
)"""

LINKED_CLIENT_GROUPS = f"""with recursive {_NEIGHBOURS},
labels(client_id, group_id) using key (client_id) as (
    select distinct client_id, client_id from known
    union all
    select there, min(l.group_id) from labels l join neighbours on l.client_id = here
        join recurring.labels so_far on so_far.client_id = there
    where l.group_id < so_far.group_id group by there
),
sizes as (
    select group_id, count(distinct client_id) as group_size,
        count(distinct nullif(passport_num, '')) as group_passports
    from labels join known using (client_id) group by group_id
)
select client_id, group_id, group_size, group_passports from labels join sizes using (group_id)"""

BLACKLIST_LINK_DISTANCE = f"""with recursive {_NEIGHBOURS},
reached(client_id, distance, nearest_listed) using key (client_id) as (
    select distinct client_id, 0, client_id from known semi join blacklist_rows using (passport_num)
    where passport_num <> ''
    union all
    select there, min(r.distance) + 1, min(r.nearest_listed) from reached r join neighbours on r.client_id = here
        anti join recurring.reached so_far on so_far.client_id = there
    group by there
)
select * from reached"""

TERMINAL_RISK_PROPAGATION = f"""
with recursive cards as (from dim_cards), accounts as (from dim_accounts), clients as (from dim_clients), {LINKS},
visits as (
    select distinct card_num, terminal from fact_transactions
    where oper_result = 'SUCCESS' and card_num is not null and terminal is not null
),
suspects as (
    select distinct card_num from visits join links using (card_num)
    where passport in (select passport_num from blacklist_rows)
),
arcs as (
    select 'card' as node_type, card_num as node_id, terminal as neighbour from visits
    union all select 'terminal', terminal, card_num from visits
),
nodes as (
    select node_type, node_id, count(*) as edges,
        if(node_type = 'card' and node_id in (from suspects), 1 / (select count(*) from suspects), 0) as base
    from arcs group by node_type, node_id
),
scores as (
    select 0 as step, node_type, node_id, edges, base as score from nodes
    union all
    select s.step + 1, n.node_type, n.node_id, n.edges, 0.15 * n.base + 0.85 * sum(s.score / s.edges)
    from nodes n join arcs a using (node_type, node_id)
        join scores s on s.node_id = a.neighbour and s.node_type <> a.node_type
    where s.step < 20 group by s.step, n.node_type, n.node_id, n.edges, n.base
)
select node_type, node_id, score from scores where step = 20"""
