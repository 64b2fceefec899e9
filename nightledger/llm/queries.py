"""Queries that run each corpus operator on a full table. Each takes a session and a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightledger.llm.chat import format_conversations
from nightledger.llm.decontamination import find_benchmark_overlaps
from nightledger.llm.embeddings import find_near_duplicate_vectors
from nightledger.llm.minhash import find_near_duplicate_groups
from nightledger.llm.mixing import TemperatureTarget, mix_to_targets
from nightledger.llm.quality import ACCEPT_THRESHOLD, score_quality, train_quality
from nightledger.llm.secrets import GENERIC_RULES, find_secrets
from nightledger.llm.sharding import SHARD_COLUMNS, write_shards
from nightledger.llm.tables import read_table, written
from nightledger.llm.topics import with_topic
from nightledger.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from nightledger.llm.training import HELD_OUT, select_training_labels
from nightledger.llm.warc import WarcArchive
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import scratch_path

# Sample half of the tokens, rebalancing strongly by source, moderately by language and lightly by topic.
MIX_TARGETS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.9),
}
MIX_KEEP_SHARE = 0.5
# Fixed because `pages` has no fetch timestamp and queries never read the system clock.
CAPTURE_TIME = datetime(2024, 4, 4)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per generic kind, a digest of those spans, and the spans of all kinds."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    serialize_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    generic_spans = (
        f"filter(secrets, span -> span.kind in ({', '.join(map(repr, kinds))}))"
    )
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize_template.format(generic_spans)}, 256) as base_sha256",
        f"{serialize_template.format('secrets')} as spans",
        "bigint(size(filter(secrets, span -> span.verified))) as n_verified",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer conversation."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC and summarize the records read back, resolving revisits to their original payloads."""
    archive = WarcArchive(spark, archive_dir or scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"), CAPTURE_TIME)
    payload_summary = "named_struct('bytes', bigint(length(payload)), 'digest', sha2(payload, 256)) as payload"
    records = archive.read().selectExpr(
        "page_id", "record_id", "record_type", "refers_to_record", payload_summary
    )
    records = written(records, "records")
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id as refers_to_record", "page_id as refers_to", "payload"
    )
    revisits = lookup_join(
        records.where("record_type = 'revisit'").drop("payload"),
        originals,
        "refers_to_record",
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload.bytes as payload_bytes",
        "payload.digest as payload_digest",
        "record_type",
        "refers_to",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under `MIX_TARGETS` and whether it was sampled."""
    mixed = mix_to_targets(
        with_topic(read_table(spark, data_dir, "documents")),
        MIX_TARGETS,
        MIX_KEEP_SHARE,
    )
    return mixed.select("doc_id", *MIX_TARGETS, "n_tokens", "probability", "sampled")


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    return scored_docs.selectExpr(
        "doc_id",
        f"{HELD_OUT} as held_out",
        "score",
        f"int(score >= {threshold}d) as predicted",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_docs = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored_docs, REJECT_THRESHOLD)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication retains it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count, and highest-coverage item with its tile count."""
    docs = read_table(spark, data_dir, "documents")
    overlap_stats = (
        find_benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            expr("count(*) as n_items"),
            expr(
                "min(struct(-coverage, item_id, coverage, size(tiles) as n_tiles)) as best"
            ),
        )
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items is not null as contaminated",
            "coalesce(n_items, 0) as n_items",
            "best.item_id",
            "best.coverage",
            "best.n_tiles",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    network = train_quality(
        docs, select_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _select_predictions(score_quality(docs, network), ACCEPT_THRESHOLD)


def document_shards(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards and return each document's shard assignment."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir or scratch_path(spark, "shards"),
    )
    return shards.select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) as n_bytes"),
        *SHARD_COLUMNS,
    )


QUERIES = (
    secret_spans,
    near_duplicate_documents,
    formatted_chats,
    archived_pages,
    mixed_documents,
    toxicity_scores,
    near_duplicate_embeddings,
    benchmark_contamination,
    quality_scores,
    document_shards,
)
