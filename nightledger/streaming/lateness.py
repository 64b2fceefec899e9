"""Allowed lateness for transactions processed in event-time order."""

# A transaction may be delivered on its event date or up to this many days later.
GRACE_DAYS = 2

_DELAY_DAYS = "datediff(file_date, cast(trans_date as date))"

# The rejection reason, or null for an on-time row. Lateness is measured against the delivery date, so that a
# single outlier timestamp can't make all other rows appear late.
LATENESS = f"""
    case when trans_date is null then 'no_time' when {_DELAY_DAYS} < 0 then 'dated_ahead'
         when {_DELAY_DAYS} > {GRACE_DAYS} then 'too_late' end"""
