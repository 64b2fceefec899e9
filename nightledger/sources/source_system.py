"""Extract clients, accounts and cards from the source system, using the warehouse's column names."""

from pyspark.sql import DataFrame

from nightledger.functions.text import strip_card_padding
from nightledger.schemas import CARDS, Dimension
from nightledger.sources.tables import Tables


def extract(source: Tables, dimension: Dimension) -> DataFrame:
    """Return a full extract of a dimension with its source audit timestamps, stripping only card number padding."""
    df = source.read(dimension.source).withColumnRenamed("account", "account_num")
    if dimension == CARDS:
        df = df.withColumn("card_num", strip_card_padding("card_num"))
    return df.selectExpr(*dimension.columns)
