"""From raw documents to training shards: drop toxic, duplicate and contaminated ones, mix the rest, and shard it.

Each stage consumes the output of the previous one. Intermediate results are written to shared storage and read
back, so losing an executor only recomputes tasks of the current stage.

In every stage, texts are never truncated, extra columns pass through regardless of their names, and empty input
produces empty output. Each stage documents how it handles nulls and duplicate rows.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.decontamination import decontaminate
from nightledger.llm.minhash import drop_near_duplicates
from nightledger.llm.mixing import mix_to_targets
from nightledger.llm.queries import MIX_KEEP_SHARE, MIX_TARGETS, toxicity_model
from nightledger.llm.sharding import repartition_by_shard
from nightledger.llm.tables import (
    pack_columns,
    read_table,
    unpack_columns,
    written_step,
)
from nightledger.llm.topics import with_topic
from nightledger.llm.toxicity import drop_toxic
from nightledger.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`.

    Null text is classified as an empty string. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with null or blank text or a null id are always kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    Rows with null or empty text or a null id are always kept. Rows with the same id are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token distribution by source, language and topic.

    A null source or language is its own category, and null text has zero tokens. Duplicate rows are kept or
    dropped together.
    """
    packed = pack_columns(
        docs, **{name: docs[name] for name in ("doc_id", "text", "source", "lang")}
    )
    return unpack_columns(
        mix_to_targets(with_topic(packed), MIX_TARGETS, MIX_KEEP_SHARE).where("sampled")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repartition all documents by shard, adding or overwriting `shard`, `shard_depth` and `shard_bytes`.

    Null text counts as zero bytes, a text over the size limit gets its own shard, and duplicate rows share a shard.
    """
    return repartition_by_shard(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. The result is readable until the application ends."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    options = parser.parse_args()
    run(build_session(), options.data).write.partitionBy("shard").parquet(
        options.output
    )
