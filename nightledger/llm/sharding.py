"""Size-bounded corpus sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Documents are bucketed by hash prefix. A bucket is split on the next bit only when it exceeds the size limit, so as
the corpus grows, a document either stays in its shard or moves to one of that shard's children.

The directory is a table indexed by prefix bits. Its first level is deep enough for typical document sizes. The few
entries that remain oversized get their own sublevel, so a very large document cannot repeatedly double the directory.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from nightledger.llm.tables import pack_columns, unpack_columns, written
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.storage.folders import escape_glob

SHARD_BYTES = 32 << 20
SHARD_COLUMNS = ("shard", "shard_depth", "shard_bytes")
_HASH_BITS = 62
_BITS_PER_SUBLEVEL = 8


class _DirectoryLevel(NamedTuple):
    """One directory level. `entries` maps each `slot` (a hash prefix of length `bits`) to a `bucket`."""

    bits: int
    entries: DataFrame


def _with_slot(df: DataFrame, bits: int) -> DataFrame:
    return df.withColumn("slot", shiftright("hash", _HASH_BITS - bits))


def _split_buckets(
    sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> _DirectoryLevel:
    """Split oversized buckets from `min_depth` down to depth `bits`. Slots that remain oversized get a null bucket."""
    agg_exprs = (
        expr("sum(bytes) as bytes"),
        expr("min(least) as least"),
        expr("max(greatest) as greatest"),
    )
    slots = _with_slot(sizes, bits).withColumns(
        {"least": col("hash"), "greatest": col("hash")}
    )
    slots = written(slots.groupBy("slot").agg(*agg_exprs), "slots")
    prefixes = slots.selectExpr("*", f"explode(sequence({min_depth}, {bits})) as depth")
    # Prepend a 1 bit so that shard IDs are unique across depths.
    prefixes = prefixes.withColumn(
        "shard", expr(f"shiftright(slot + {1 << bits}L, {bits} - depth)")
    )
    valid_shards = (
        prefixes.groupBy("shard")
        .agg(*agg_exprs)
        .where(f"bytes <= {max_bytes} or least = greatest")
    )
    buckets = prefixes.select("slot", "depth", "shard").join(
        valid_shards.select("shard", "bytes"), "shard", "left"
    )
    shallowest_bucket = expr(
        "min(if(bytes is not null, struct(depth, shard, bytes), null)) as bucket"
    )
    return _DirectoryLevel(
        bits, written(buckets.groupBy("slot").agg(shallowest_bucket), "directory")
    )


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    levels = [
        _split_buckets(
            sizes,
            0,
            min((total_bytes // max_bytes).bit_length() + 2, _HASH_BITS),
            max_bytes,
        )
    ]
    while not (oversized_slots := levels[-1].entries.where("bucket is null")).isEmpty():
        bits = levels[-1].bits
        sizes = written(
            lookup_join(_with_slot(sizes, bits), oversized_slots, "slot", "left_semi"),
            "sizes",
        )
        levels.append(
            _split_buckets(
                sizes, bits + 1, min(bits + _BITS_PER_SUBLEVEL, _HASH_BITS), max_bytes
            )
        )
    return levels


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each row a `shard` by hashing `doc_id`, limiting each shard to `max_bytes` of UTF-8 `text`.

    In binary, `shard` is a 1 followed by a hash prefix of `shard_depth` bits. `shard_bytes` is the shard's size.

    An oversized text is not split and gets its own shard. The same applies to rows that share a `doc_id` (including
    null) and together exceed the limit. Duplicate rows each count toward the size, and null text counts as zero bytes.
    Existing `SHARD_COLUMNS` are replaced, other columns are preserved, and empty input produces empty output.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    doc_hash = shiftrightunsigned(xxhash64(docs["doc_id"]), 64 - _HASH_BITS)
    df = pack_columns(
        docs, hash=doc_hash, bytes=coalesce(octet_length(docs["text"]), lit(0))
    )
    sizes = written(df.select("hash", "bytes"), "sizes")
    df = df.withColumn("found", lit(None))
    for bits, entries in _build_directory(sizes, max_bytes):
        df = lookup_join(
            _with_slot(df, bits),
            entries,
            "slot",
            "left",
            HotKeys(_with_slot(sizes, bits), "slot"),
        )
        df = df.withColumn("found", coalesce("found", "bucket")).drop("bucket")
    df = df.selectExpr(
        "row", "found.shard", "found.depth as shard_depth", "found.bytes as shard_bytes"
    )
    return unpack_columns(df, *SHARD_COLUMNS)


def repartition_by_shard(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Apply `assign_shards`, then colocate each shard's rows in one partition, sorted by `doc_id`."""
    return (
        assign_shards(docs, max_bytes)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write each shard as one Parquet file under `path/shard=N` and read the result back. `path` must not exist."""
    sharded_docs = repartition_by_shard(docs, max_bytes)
    sharded_docs.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(escape_glob(path))
