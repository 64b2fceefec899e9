"""Build and write the fraud report: the findings of all four rules, partitioned by report date."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, expr, lit

from nightledger.fraud import cities, documents, probing
from nightledger.fraud.holders import PERSON_COLUMNS, Holders
from nightledger.fraud.watchlist import Watchlist
from nightledger.functions.clock import to_calendar_date
from nightledger.operators.sequences import SliceBoundaries
from nightledger.operators.skew import lookup_join
from nightledger.sources.tables import Tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release

REPORT_TABLE = "rep_fraud"
REPORT_SCHEMA = "event_dt date, passport string, fio string, phone string, event_type string, report_dt date"
BLACKLIST_TABLE = "fact_passport_blacklist"
HIT_COLUMNS = ("event_type", "card_num", "trans_id", "trans_date")

_NIGHTLY_SCOPE = ("file_date",)


def find_city_change_hits(
    transactions: DataFrame,
    terminals: DataFrame,
    hot_cards: SliceBoundaries,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the transactions that trigger rule 3, evaluating each `scope` group independently."""
    city_changes = cities.find_city_changes(
        cities.sightings(transactions, terminals, scope, hot_cards.sample),
        scope,
        hot_cards,
    )
    return city_changes.withColumn("event_type", lit("3")).selectExpr(
        *scope, *HIT_COLUMNS
    )


def find_probing_hits(
    transactions: DataFrame, hot_cards: SliceBoundaries, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the transactions that trigger rule 4, evaluating each `scope` group independently."""
    matches = probing.find_probing_matches(
        transactions, scope=scope, hot_cards=hot_cards
    )
    return matches.withColumn("event_type", lit("4")).selectExpr(*scope, *HIT_COLUMNS)


def sequence_hits(
    transactions: DataFrame,
    terminals: DataFrame,
    hot_cards: SliceBoundaries,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the union of `find_city_change_hits` and `find_probing_hits`."""
    city_hits = find_city_change_hits(transactions, terminals, hot_cards, scope)
    return city_hits.unionByName(find_probing_hits(transactions, hot_cards, scope))


def get_first_hit_per_card(hits: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the earliest hit time per card, rule and `scope` group. Rule 3 reports only this hit."""
    return hits.groupBy(*scope, "event_type", "card_num").agg(
        expr("min(trans_date) as trans_date")
    )


def build_card_alerts(hits: DataFrame, holders: Holders) -> DataFrame:
    """Join hits to cardholders, producing one alert per hit and matching cardholder row."""
    return holders.attach(hits.withColumnRenamed("trans_date", "first_ts"))


def format_report(alerts: DataFrame, report_date: date | Column) -> DataFrame:
    """Project alerts to the report table's schema."""
    event_dt = to_calendar_date("first_ts").alias("event_dt")
    report_dt = lit(report_date).alias("report_dt")
    return alerts.select(event_dt, *PERSON_COLUMNS, "event_type", report_dt)


@dataclass(frozen=True)
class Screening:
    """The input tables of the four fraud rules, with methods to evaluate the rules."""

    transactions: DataFrame
    blacklist: DataFrame
    terminals: DataFrame
    holders: Holders

    @classmethod
    def of(cls, tables: Tables, blacklist_table: str = BLACKLIST_TABLE) -> "Screening":
        transactions = tables.read("fact_transactions")
        terminals = tables.read("dim_terminals")
        return cls(
            transactions, tables.read(blacklist_table), terminals, Holders.of(tables)
        )

    @cached_property
    def hot_cards(self) -> SliceBoundaries:
        return probing.sample_hot_cards(self.transactions, self.terminals)

    def report(self, report_date: date) -> DataFrame:
        """Return the findings from evaluating all transactions as a single batch."""
        return self._findings(self._screened_days(()), report_date, ())

    def report_of_one_night(self, report_date: date) -> DataFrame:
        """Return the same findings as `report`, using a plan optimized for about one day of transactions."""
        watchlist = Watchlist.of_everyone(self.holders, self.blacklist)
        return self._findings(
            watchlist.client_days(documents.card_days(self.transactions)),
            report_date,
            (),
        )

    def nightly_reports(self) -> DataFrame:
        """Evaluate each `file_date` independently in one pass, using the following day as its report date."""
        return self._findings(
            self._screened_days(_NIGHTLY_SCOPE),
            date_add("file_date", 1),
            _NIGHTLY_SCOPE,
        )

    def reports_on_snapshots(self) -> DataFrame:
        """Like `nightly_reports`, but apply each blacklist entry and terminal row only to its own `file_date`."""
        blacklisted = self.blacklist.selectExpr(
            "file_date", "passport_num as passport", "true as listed"
        ).distinct()
        candidates = self._screened_days(_NIGHTLY_SCOPE).drop("listed")
        screened = lookup_join(
            materialize(candidates, "client-days"),
            blacklisted,
            ["passport", "file_date"],
            "left",
        )
        return self._findings(screened, date_add("file_date", 1), _NIGHTLY_SCOPE)

    def _screened_days(self, scope: Sequence[str]) -> DataFrame:
        watchlist = Watchlist.of(self.holders, self.blacklist)
        return watchlist.client_days(
            documents.card_days(self.transactions, scope), scope
        )

    def _findings(
        self, screened_days: DataFrame, report_date: date | Column, scope: Sequence[str]
    ) -> DataFrame:
        document_alerts = documents.document_alerts(screened_days, scope)
        city_hits = get_first_hit_per_card(
            find_city_change_hits(
                self.transactions, self.terminals, self.hot_cards, scope
            ),
            scope,
        )
        probing_hits = find_probing_hits(self.transactions, self.hot_cards, scope).drop(
            "trans_id"
        )
        sequence_alerts = build_card_alerts(
            city_hits.unionByName(probing_hits), self.holders
        )
        return format_report(document_alerts, report_date).unionByName(
            format_report(sequence_alerts, report_date)
        )


def write_report(
    release: Release, findings: DataFrame, report_dates: Iterable[date]
) -> DataFrame:
    """Overwrite the report partitions for `report_dates`, including dates that now have no findings."""
    return release.replace_partitions(
        REPORT_TABLE, findings, "report_dt", even_if_empty=report_dates
    )


def write_rule(
    release: Release, findings: DataFrame, event_type: str, report_date: date
) -> DataFrame:
    """Overwrite one rule's findings for `report_date`, preserving the other rules' findings in that partition."""
    is_target_rule = col("event_type") == event_type
    if REPORT_TABLE in release:
        findings = findings.unionByName(
            release.read(REPORT_TABLE, [report_date]).where(~is_target_rule)
        )
    return write_report(release, findings, [report_date]).where(is_target_rule)
