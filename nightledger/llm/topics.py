"""Coarse keyword-based topic tagging for documents without a topic, using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, when

# Lowercase keywords for each topic. Earlier topics take precedence.
TOPIC_KEYWORDS = {
    "legal": ("all rights reserved", "copyright", "license"),
    "software": ("#include", "function(", "token ="),
    "web": ("@", "http", "www."),
}
GENERAL_TOPIC = "general"


def with_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Set `topic` to the first topic with a keyword in `text`, ignoring case. Null or unmatched text gets `GENERAL_TOPIC`."""
    topic_expr = lit(GENERAL_TOPIC)
    for topic, phrases in reversed(keywords.items()):
        topic_expr = when(
            reduce(or_, map(col("topic").contains, phrases)), topic
        ).otherwise(topic_expr)
    # Lowercase in a separate step so that it runs once per text rather than once per keyword.
    return docs.withColumn("topic", lower("text")).withColumn("topic", topic_expr)
