"""Transaction-level evidence for fraud findings, and summaries for client reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.fraud.documents import client_terms, build_rule_conditions, successes
from nightledger.fraud.report import Screening, sequence_hits
from nightledger.functions.clock import to_calendar_date
from nightledger.operators.frames import label_rows
from nightledger.operators.ranking import rank_by_counts
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize

EVENT_TYPES = ("1", "2", "3", "4")
_OPERATION_COLUMNS = ("card_num", "trans_id", "trans_date")


def build_evidence(screening: Screening) -> DataFrame:
    """Return rule hits deduplicated on `event_type`, `client_id`, `card_num`, `trans_id` and `trans_date`."""
    transactions = screening.transactions
    hot_cards = screening.hot_cards
    # Union successful transactions (null `found_by`) with the hits of rules 3 and 4 to join to clients only once.
    hits = sequence_hits(
        transactions, screening.terminals, hot_cards
    ).withColumnRenamed("event_type", "found_by")
    candidates = hits.unionByName(
        successes(transactions).select(*_OPERATION_COLUMNS), allowMissingColumns=True
    )
    validity = materialize(
        client_terms(screening.holders, screening.blacklist), "client-terms"
    )
    rules = {
        rule: f"found_by is null and ({condition})"
        for rule, condition in build_rule_conditions("trans_date").items()
    }
    rules |= {rule: f"found_by = '{rule}'" for rule in EVENT_TYPES if rule not in rules}
    labelled = label_rows(
        lookup_join(candidates, validity, "card_num", hot=hot_cards),
        "event_type",
        rules,
    )
    return labelled.select("event_type", "client_id", *_OPERATION_COLUMNS).distinct()


def rank_clients(evidence: DataFrame) -> DataFrame:
    """Rank clients by number of rules violated, then by total hits. Rank 1 is the highest risk."""
    hit_counts = {
        f"hits_{rule}": expr(f"count_if(event_type = '{rule}')") for rule in EVENT_TYPES
    }
    client_counts = evidence.groupBy("client_id").agg(
        *(count.alias(name) for name, count in hit_counts.items())
    )
    scored = client_counts.selectExpr(
        "*",
        " + ".join(f"int({name} > 0)" for name in hit_counts) + " as rules_broken",
        " + ".join(hit_counts) + " as hits",
    )
    return rank_by_counts(scored, "risk_rank", "rules_broken", "hits").drop("hits")


def summarize_by_day(evidence: DataFrame) -> DataFrame:
    """Count flagged transactions, cards, clients and newly flagged clients per day and rule."""
    group_keys = ["event_dt", "event_type"]
    dated_evidence = evidence.where("trans_date is not null").withColumn(
        "event_dt", to_calendar_date("trans_date")
    )
    dated_evidence = materialize(dated_evidence, "evidence")
    transaction_counts = (
        dated_evidence.drop("client_id")
        .distinct()
        .groupBy(*group_keys)
        .agg(expr("count(*) as hits"), expr("count(distinct card_num) as cards"))
    )
    client_days = dated_evidence.select(*group_keys, "client_id").distinct()
    client_counts = (
        client_days.selectExpr(
            *group_keys,
            "min(event_dt) over (partition by event_type, client_id) as first_dt",
        )
        .groupBy(*group_keys)
        .agg(
            expr("count(*) as clients"),
            expr("count_if(event_dt = first_dt) as new_clients"),
        )
    )
    return transaction_counts.join(client_counts, group_keys)
