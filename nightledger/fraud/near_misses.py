"""Find blacklisted clients that rule 1 misses because it requires an exact passport number match."""

from pyspark.sql import DataFrame

from nightledger.fraud.holders import deduplicate_blacklist
from nightledger.functions.text import extract_digits
from nightledger.operators.skew import HotKeys, lookup_join


def find_blacklist_near_misses(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Join client passports with no exact blacklist match to every blacklist entry with the same digits."""
    entries = deduplicate_blacklist(blacklist).withColumn(
        "digits", extract_digits("passport")
    )
    passports = clients.selectExpr("client_id", "passport_num as passport").withColumn(
        "digits", extract_digits("passport")
    )
    unmatched = lookup_join(
        passports.distinct(),
        entries.select("passport"),
        "passport",
        "left_anti",
        HotKeys(passports, "passport"),
    )
    blacklist_lookup = entries.withColumnRenamed("passport", "listed_passport")
    near_misses = lookup_join(
        unmatched, blacklist_lookup, "digits", hot=HotKeys(passports, "digits")
    )
    return near_misses.selectExpr(
        "client_id", "passport as client_passport", "listed_passport", "entry_dt"
    )
