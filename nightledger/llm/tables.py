"""Schemas and helpers for corpus tables and the intermediate tables written by corpus jobs."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.session import session_settings
from nightledger.storage.scratch import materialize, short_lived_scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_WRITE_CONF = {
    # Shuffling text writes files as large as the corpus, which Spark would otherwise keep until the next GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`. Extra columns and different numeric widths are allowed."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def written(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared scratch storage, clean up the upstream shuffle files, and return the table."""
    with session_settings(rows.sparkSession, _WRITE_CONF):
        return materialize(rows, label)


def written_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run `step`, materialize its result with `written`, then delete the step's intermediate tables."""
    outer_context = copy_context()
    with short_lived_scratch(spark):
        return outer_context.run(written, step(), label)


def pack_columns(rows: DataFrame, **keys: Column) -> DataFrame:
    """Pack all input columns into a `row` struct so that the computed `keys` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"), *(column.alias(name) for name, column in keys.items())
    )


def unpack_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns packed by `pack_columns` and append `extra_cols`, which replace any of the same name."""
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on `doc_id`."""
    ids = written(excluded_docs.select("doc_id").distinct(), "unwanted")
    return unpack_columns(
        lookup_join(
            pack_columns(docs, doc_id=docs["doc_id"]),
            ids,
            "doc_id",
            "left_anti",
            HotKeys(docs, "doc_id"),
        )
    )
